-- Exact daily quantiles of score_var1 per source, long form.
WITH q AS (
  SELECT source_id, CAST(ts AS DATE) AS ts_index,
         quantile_cont(score_var1, [0.5, 0.75, 0.95, 0.98, 0.99]) AS qs
  FROM observations
  WHERE ts IS NOT NULL AND score_var1 IS NOT NULL AND NOT isnan(score_var1)
  GROUP BY 1, 2)
SELECT source_id, ts_index, (['50%', '75%', '95%', '98%', '99%'])[i] AS qp, qs[i] AS value
FROM q, range(1, 6) r(i)
ORDER BY source_id, ts_index, i
