-- Daily sample standard deviation of score_var4; undefined results dropped.
SELECT source_id, ts_index, value FROM (
  SELECT source_id, CAST(ts AS DATE) AS ts_index, stddev_samp(score_var4) AS value
  FROM observations
  WHERE ts IS NOT NULL AND score_var4 IS NOT NULL AND NOT isnan(score_var4)
  GROUP BY 1, 2)
WHERE value IS NOT NULL AND NOT isnan(value)
