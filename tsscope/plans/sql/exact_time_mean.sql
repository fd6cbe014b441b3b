-- Mean of score_var3 per source and exact timestamp.
SELECT source_id, ts AS ts_index, avg(score_var3) AS value
FROM observations
WHERE ts IS NOT NULL AND score_var3 IS NOT NULL AND NOT isnan(score_var3)
GROUP BY 1, 2
HAVING NOT isnan(avg(score_var3))
ORDER BY source_id, ts_index
