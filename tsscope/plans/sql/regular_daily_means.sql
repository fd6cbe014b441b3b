-- Daily means of every feed and variable on an unbroken calendar, gaps filled along straight lines.
WITH newest AS (
  SELECT * FROM observations
  QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY received_at DESC, file_name DESC) = 1),
long AS (
  UNPIVOT (SELECT source_id, ts, score_var1 AS VAR1, score_var2 AS VAR2, score_var3 AS VAR3, score_var4 AS VAR4, score_var5 AS VAR5,
                  score_var6 AS VAR6, score_var7 AS VAR7, score_var8 AS VAR8, score_var9 AS VAR9 FROM newest WHERE ts IS NOT NULL)
  ON VAR1, VAR2, VAR3, VAR4, VAR5, VAR6, VAR7, VAR8, VAR9 INTO NAME label VALUE value),
clean AS (SELECT * FROM long WHERE label IN (SELECT label FROM variable_catalog WHERE enabled) AND isfinite(value)),
daily AS (SELECT source_id, label, CAST(ts AS DATE) AS ts_index, avg(value) AS value FROM clean GROUP BY ALL),
days AS (
  SELECT source_id, label, CAST(unnest(generate_series(min(ts_index), max(ts_index), INTERVAL 1 DAY)) AS DATE) AS ts_index
  FROM daily GROUP BY source_id, label),
known AS (
  SELECT g.*, d.value,
         last_value(CASE WHEN d.value IS NOT NULL THEN {'t': g.ts_index, 'v': d.value} END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a,
         first_value(CASE WHEN d.value IS NOT NULL THEN {'t': g.ts_index, 'v': d.value} END IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b
  FROM days g LEFT JOIN daily d USING (source_id, label, ts_index) WINDOW w AS (PARTITION BY source_id, label ORDER BY ts_index))
SELECT source_id, label, ts_index, coalesce(value, a.v + (b.v - a.v) * (ts_index - a.t) / (b.t - a.t)) AS value, value IS NULL AS is_filled FROM known
