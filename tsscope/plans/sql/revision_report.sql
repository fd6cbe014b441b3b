-- Daily means of every feed and variable as they stood two days after the day began, and as they stand now.
WITH long AS (
  UNPIVOT (SELECT DISTINCT obs_id, source_id, ts, received_at, file_name, score_var1 AS VAR1, score_var2 AS VAR2, score_var3 AS VAR3, score_var4 AS VAR4,
                  score_var5 AS VAR5, score_var6 AS VAR6, score_var7 AS VAR7, score_var8 AS VAR8, score_var9 AS VAR9 FROM observations)
  ON VAR1, VAR2, VAR3, VAR4, VAR5, VAR6, VAR7, VAR8, VAR9 INTO NAME label VALUE value),
versions AS (SELECT DISTINCT obs_id, received_at, file_name FROM observations),
ends AS (
  SELECT *, lead(received_at) OVER (PARTITION BY obs_id ORDER BY received_at, file_name) AS replaced_at FROM versions),
states AS (
  SELECT source_id, label, CAST(ts AS DATE) AS ts_index, value, replaced_at IS NULL AS final,
         received_at < CAST(ts AS DATE) + INTERVAL 2 DAY AND coalesce(replaced_at >= CAST(ts AS DATE) + INTERVAL 2 DAY, true) AS shown
  FROM long JOIN ends USING (obs_id, received_at, file_name)
  WHERE ts IS NOT NULL AND isfinite(value) AND label IN (SELECT label FROM variable_catalog WHERE enabled))
SELECT source_id, label, ts_index, count(*) FILTER (shown) AS n_first, avg(value) FILTER (shown) AS first_value,
       count(*) FILTER (final) AS n_final, avg(value) FILTER (final) AS final_value
FROM states WHERE shown OR final GROUP BY ALL
