-- Unaggregated daily series of score_var1 (VAR1) over [2024-01-01, 2024-07-01).
SELECT source_id, CAST(ts AS DATE) AS ts_index, score_var1 AS value
FROM observations
WHERE ts >= TIMESTAMP '2024-01-01 00:00:00' AND ts < TIMESTAMP '2024-07-01 00:00:00'
  AND score_var1 IS NOT NULL AND NOT isnan(score_var1)
ORDER BY source_id, ts_index
