-- Days whose 99th percentile of score_var2 lies outside its source's fences (k = 3).
WITH d AS (
  SELECT source_id, CAST(ts AS DATE) AS ts_index, quantile_cont(score_var2, 0.99) AS value FROM observations
  WHERE ts IS NOT NULL AND score_var2 IS NOT NULL AND NOT isnan(score_var2) AND abs(score_var2) < 'Infinity'::DOUBLE
  GROUP BY 1, 2),
f AS (SELECT source_id, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM d GROUP BY 1)
SELECT d.source_id, d.ts_index, d.value, q1 - 3 * (q3 - q1) AS lower, q3 + 3 * (q3 - q1) AS upper,
       d.value < q1 - 3 * (q3 - q1) OR d.value > q3 + 3 * (q3 - q1) AS is_anomaly
FROM d JOIN f USING (source_id)
