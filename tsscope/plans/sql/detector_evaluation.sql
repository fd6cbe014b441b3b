-- Precision and recall of rolling-residual flags (daily finite score_var1 mean, k = 3) against VAR1 incidents.
WITH d AS (
  SELECT source_id, CAST(ts AS DATE) AS ts_index,
         CAST(sum(CAST(score_var1 AS DECIMAL(38, 10))) AS DOUBLE) / count(*) AS value FROM observations
  WHERE ts IS NOT NULL AND score_var1 IS NOT NULL AND NOT isnan(score_var1) AND abs(score_var1) < 'Infinity'::DOUBLE
  GROUP BY 1, 2),
r AS (
  SELECT *, value - CASE WHEN count(*) OVER w = 7 THEN avg(value) OVER w END AS residual FROM d
  WINDOW w AS (PARTITION BY source_id ORDER BY ts_index ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
f AS (SELECT source_id, quantile_cont(residual, 0.25) AS q1, quantile_cont(residual, 0.75) AS q3
      FROM r WHERE residual IS NOT NULL GROUP BY 1),
flags AS (
  SELECT r.source_id, r.ts_index,
         coalesce(r.residual < q1 - 3 * (q3 - q1) OR r.residual > q3 + 3 * (q3 - q1), false) AS is_anomaly
  FROM r LEFT JOIN f USING (source_id)),
inc AS (
  SELECT incident_id, source_id, starts_at, ends_at FROM incidents
  WHERE upper(trim(label)) = 'VAR1' AND kind <> 'false_alarm'),
cov AS (
  SELECT fl.source_id, fl.ts_index, fl.is_anomaly, i.incident_id
  FROM flags fl JOIN inc i ON i.source_id = fl.source_id
   AND i.starts_at < fl.ts_index + INTERVAL 1 DAY
   AND (i.ends_at IS NULL OR (i.ends_at > fl.ts_index AND i.ends_at > i.starts_at))),
per_source AS (
  SELECT source_id, CAST(count_if(is_anomaly) AS BIGINT) AS n_flagged,
         CAST(count_if(is_anomaly AND EXISTS (SELECT 1 FROM cov c WHERE c.source_id = flags.source_id
                                               AND c.ts_index = flags.ts_index)) AS BIGINT) AS n_hit
  FROM flags GROUP BY 1),
n_inc AS (SELECT source_id, count(*) AS n_incidents FROM inc GROUP BY 1),
n_det AS (SELECT source_id, count(DISTINCT incident_id) AS n_detected FROM cov WHERE is_anomaly GROUP BY 1)
SELECT p.source_id, p.n_flagged, p.n_hit, CAST(coalesce(n_incidents, 0) AS BIGINT) AS n_incidents,
       CAST(coalesce(n_detected, 0) AS BIGINT) AS n_detected,
       CASE WHEN p.n_flagged > 0 THEN p.n_hit / p.n_flagged END AS precision,
       CASE WHEN coalesce(n_incidents, 0) > 0 THEN coalesce(n_detected, 0) / n_incidents END AS recall
FROM per_source p LEFT JOIN n_inc USING (source_id) LEFT JOIN n_det USING (source_id)
