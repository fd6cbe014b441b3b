-- Daily mean of score_var1 per source from 2024-06-01.
SELECT source_id, CAST(ts AS DATE) AS ts_index, avg(score_var1) AS value FROM observations
WHERE ts >= TIMESTAMP '2024-06-01 00:00:00' AND score_var1 IS NOT NULL AND NOT isnan(score_var1)
GROUP BY 1, 2 HAVING NOT isnan(avg(score_var1)) ORDER BY 1, 2
