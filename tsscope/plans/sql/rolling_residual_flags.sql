-- Daily finite score_var1 mean, residual from its centred 7-row mean, fences (k = 3) on the residuals.
WITH d AS (
  SELECT source_id, CAST(ts AS DATE) AS ts_index,
         CAST(sum(CAST(score_var1 AS DECIMAL(38, 10))) AS DOUBLE) / count(*) AS value FROM observations
  WHERE ts IS NOT NULL AND score_var1 IS NOT NULL AND NOT isnan(score_var1) AND abs(score_var1) < 'Infinity'::DOUBLE
  GROUP BY 1, 2),
r AS (
  SELECT *, value - CASE WHEN count(*) OVER w = 7 THEN avg(value) OVER w END AS residual FROM d
  WINDOW w AS (PARTITION BY source_id ORDER BY ts_index ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
f AS (SELECT source_id, quantile_cont(residual, 0.25) AS q1, quantile_cont(residual, 0.75) AS q3
      FROM r WHERE residual IS NOT NULL GROUP BY 1)
SELECT r.source_id, r.ts_index, r.value, r.residual,
       coalesce(r.residual < q1 - 3 * (q3 - q1) OR r.residual > q3 + 3 * (q3 - q1), false) AS is_anomaly
FROM r LEFT JOIN f USING (source_id)
