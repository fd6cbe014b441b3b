-- Point series of score_var4: raw timestamps, no aggregation.
SELECT source_id, ts AS ts_index, score_var4 AS value
FROM observations
WHERE ts IS NOT NULL AND score_var4 IS NOT NULL AND NOT isnan(score_var4)
ORDER BY source_id, ts_index
