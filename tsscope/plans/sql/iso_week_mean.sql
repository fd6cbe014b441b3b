-- Weekly mean of score_var1 keyed by the Monday of the ISO week.
SELECT source_id, CAST(date_trunc('week', CAST(ts AS DATE)) AS DATE) AS ts_index, avg(score_var1) AS value
FROM observations
WHERE ts IS NOT NULL AND score_var1 IS NOT NULL AND NOT isnan(score_var1)
GROUP BY 1, 2
HAVING NOT isnan(avg(score_var1))
ORDER BY source_id, ts_index
