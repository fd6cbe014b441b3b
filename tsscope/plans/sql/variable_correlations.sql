-- Correlation of the daily means of every two variables of a feed.
WITH newest AS (
  SELECT * FROM observations
  QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY received_at DESC, file_name DESC) = 1),
long AS (
  UNPIVOT (SELECT source_id, ts, score_var1 AS VAR1, score_var2 AS VAR2, score_var3 AS VAR3, score_var4 AS VAR4, score_var5 AS VAR5,
                  score_var6 AS VAR6, score_var7 AS VAR7, score_var8 AS VAR8, score_var9 AS VAR9 FROM newest WHERE ts IS NOT NULL)
  ON VAR1, VAR2, VAR3, VAR4, VAR5, VAR6, VAR7, VAR8, VAR9 INTO NAME label VALUE value),
clean AS (SELECT * FROM long WHERE label IN (SELECT label FROM variable_catalog WHERE enabled) AND isfinite(value)),
daily AS (SELECT source_id, label, CAST(ts AS DATE) AS ts_index, avg(value) AS value FROM clean GROUP BY ALL)
SELECT a.source_id, a.label AS label_a, b.label AS label_b, count(*) AS n_days,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS correlation
FROM daily a JOIN daily b ON a.source_id = b.source_id AND a.ts_index = b.ts_index AND a.label < b.label
GROUP BY ALL
