-- F1 of rolling-residual flags against VAR1 incidents for each fence multiplier; the best is chosen.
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
inc AS (
  SELECT incident_id, source_id, starts_at, ends_at FROM incidents
  WHERE upper(trim(label)) = 'VAR1' AND kind <> 'false_alarm'),
lab AS (
  SELECT r.*, f.q1, f.q3,
         EXISTS (SELECT 1 FROM inc i WHERE i.source_id = r.source_id AND i.starts_at < r.ts_index + INTERVAL 1 DAY
                 AND (i.ends_at IS NULL OR (i.ends_at > r.ts_index AND i.ends_at > i.starts_at))) AS pos
  FROM r LEFT JOIN f USING (source_id)),
ks AS (SELECT * FROM (VALUES (1.5), (2.0), (2.5), (3.0), (4.0), (5.0)) t(k)),
s AS (
  SELECT CAST(k AS DOUBLE) AS k,
         coalesce(residual < q1 - k * (q3 - q1) OR residual > q3 + k * (q3 - q1), false) AS flagged, pos
  FROM lab, ks),
c AS (
  SELECT k, CAST(count_if(flagged AND pos) AS BIGINT) AS tp, CAST(count_if(flagged AND NOT pos) AS BIGINT) AS fp,
         CAST(count_if(NOT flagged AND pos) AS BIGINT) AS fn FROM s GROUP BY k)
SELECT k, tp, fp, fn, CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1,
       row_number() OVER (ORDER BY CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END DESC NULLS LAST, k) = 1
         AS chosen
FROM c
