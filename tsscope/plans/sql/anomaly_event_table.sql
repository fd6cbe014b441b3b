-- Runs of consecutive days outside their series' fences, and the feeds that have such a day of the same variable meanwhile.
WITH newest AS (
  SELECT * FROM observations
  QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY received_at DESC, file_name DESC) = 1),
long AS (
  UNPIVOT (SELECT source_id, ts, score_var1 AS VAR1, score_var2 AS VAR2, score_var3 AS VAR3, score_var4 AS VAR4, score_var5 AS VAR5,
                  score_var6 AS VAR6, score_var7 AS VAR7, score_var8 AS VAR8, score_var9 AS VAR9 FROM newest WHERE ts IS NOT NULL)
  ON VAR1, VAR2, VAR3, VAR4, VAR5, VAR6, VAR7, VAR8, VAR9 INTO NAME label VALUE value),
clean AS (SELECT * FROM long WHERE label IN (SELECT label FROM variable_catalog WHERE enabled) AND isfinite(value)),
daily AS (SELECT source_id, label, CAST(ts AS DATE) AS ts_index, avg(value) AS value FROM clean GROUP BY ALL),
rolled AS (
  SELECT *, value - CASE WHEN count(*) OVER w = 7 THEN avg(value) OVER w END AS residual FROM daily
  WINDOW w AS (PARTITION BY source_id, label ORDER BY ts_index ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
fences AS (
  SELECT source_id, label, quantile_cont(residual, 0.25) AS q1, quantile_cont(residual, 0.75) AS q3
  FROM rolled WHERE residual IS NOT NULL GROUP BY ALL),
flagged AS (
  SELECT r.* FROM rolled r JOIN fences USING (source_id, label)
  WHERE residual < q1 - 3 * (q3 - q1) OR residual > q3 + 3 * (q3 - q1)),
runs AS (SELECT *, ts_index - CAST(row_number() OVER (PARTITION BY source_id, label ORDER BY ts_index) AS INTEGER) AS run FROM flagged),
events AS (
  SELECT source_id, label, min(ts_index) AS first_day, max(ts_index) AS last_day, count(*) AS n_days,
         first({'d': ts_index, 'v': value} ORDER BY abs(residual) DESC, ts_index) AS peak
  FROM runs GROUP BY source_id, label, run)
SELECT source_id, label, first_day, last_day, n_days, peak.d AS peak_day, peak.v AS peak_value,
       (SELECT count(DISTINCT f.source_id) FROM flagged f WHERE f.label = e.label AND f.ts_index BETWEEN e.first_day AND e.last_day) AS n_sources
FROM events e
