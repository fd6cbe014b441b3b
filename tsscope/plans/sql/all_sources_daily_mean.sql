-- Daily mean of score_var1 over all sources, with the count.
SELECT CAST(ts AS DATE) AS ts_index, avg(score_var1) AS value, CAST(count(*) AS BIGINT) AS n
FROM observations
WHERE ts IS NOT NULL AND score_var1 IS NOT NULL AND NOT isnan(score_var1)
GROUP BY 1
HAVING NOT isnan(avg(score_var1))
ORDER BY ts_index
