-- Weekly mean of score_var1 over all rows, cut to keys in ['2024-10', '2024-20').
SELECT * FROM (
  SELECT source_id, strftime(CAST(ts AS DATE), '%Y-%V') AS ts_index, avg(score_var1) AS value
  FROM observations
  WHERE ts IS NOT NULL AND score_var1 IS NOT NULL AND NOT isnan(score_var1)
  GROUP BY 1, 2
  HAVING NOT isnan(avg(score_var1)))
WHERE ts_index >= '2024-10' AND ts_index < '2024-20'
ORDER BY source_id, ts_index
