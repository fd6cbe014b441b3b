-- Weekly mean of score_var9 (VAR9) per source over [2023-03-01, 2024-12-01); week = calendar year + ISO week.
SELECT source_id, strftime(CAST(ts AS DATE), '%Y-%V') AS ts_index, avg(score_var9) AS value
FROM observations
WHERE ts >= TIMESTAMP '2023-03-01 00:00:00' AND ts < TIMESTAMP '2024-12-01 00:00:00'
  AND score_var9 IS NOT NULL AND NOT isnan(score_var9)
GROUP BY 1, 2
HAVING NOT isnan(avg(score_var9))
ORDER BY source_id, ts_index
