-- What each feed adds to every monthly change of a variable's overall mean.
WITH newest AS (
  SELECT * FROM observations
  QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY received_at DESC, file_name DESC) = 1),
long AS (
  UNPIVOT (SELECT source_id, ts, score_var1 AS VAR1, score_var2 AS VAR2, score_var3 AS VAR3, score_var4 AS VAR4, score_var5 AS VAR5,
                  score_var6 AS VAR6, score_var7 AS VAR7, score_var8 AS VAR8, score_var9 AS VAR9 FROM newest WHERE ts IS NOT NULL)
  ON VAR1, VAR2, VAR3, VAR4, VAR5, VAR6, VAR7, VAR8, VAR9 INTO NAME label VALUE value),
clean AS (SELECT * FROM long WHERE label IN (SELECT label FROM variable_catalog WHERE enabled) AND isfinite(value)),
own AS (
  SELECT label, date_trunc('month', ts) AS m, source_id, count(*) AS n, avg(value) AS mean FROM clean GROUP BY ALL),
whole AS (SELECT label, date_trunc('month', ts) AS m, count(*) AS n, avg(value) AS mean FROM clean GROUP BY ALL),
months AS (
  SELECT b.label, b.m, a.n AS n0, b.n AS n1, (a.mean + b.mean) / 2 AS mean
  FROM whole a JOIN whole b ON a.label = b.label AND b.m = a.m + INTERVAL 1 MONTH),
pairs AS (
  SELECT months.*, s.source_id, coalesce(x.n, 0) / n0 AS s0, coalesce(y.n, 0) / n1 AS s1,
         coalesce(x.mean, y.mean) AS m0, coalesce(y.mean, x.mean) AS m1
  FROM months CROSS JOIN (SELECT DISTINCT source_id FROM own) s
  LEFT JOIN own x ON x.label = months.label AND x.source_id = s.source_id AND x.m = months.m - INTERVAL 1 MONTH
  LEFT JOIN own y ON y.label = months.label AND y.source_id = s.source_id AND y.m = months.m
  WHERE x.n > 0 OR y.n > 0)
SELECT label, strftime(m, '%Y-%m') AS ts_index, source_id, (s0 + s1) / 2 * (m1 - m0) AS value_effect,
       (s1 - s0) * ((m0 + m1) / 2 - mean) AS share_effect
FROM pairs
