-- Readings during each incident outside the interquartile fences of the four weeks before it.
WITH newest AS (
  SELECT * FROM observations
  QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY received_at DESC, file_name DESC) = 1),
long AS (
  UNPIVOT (SELECT source_id, ts, score_var1 AS VAR1, score_var2 AS VAR2, score_var3 AS VAR3, score_var4 AS VAR4, score_var5 AS VAR5,
                  score_var6 AS VAR6, score_var7 AS VAR7, score_var8 AS VAR8, score_var9 AS VAR9 FROM newest WHERE ts IS NOT NULL)
  ON VAR1, VAR2, VAR3, VAR4, VAR5, VAR6, VAR7, VAR8, VAR9 INTO NAME label VALUE value),
clean AS (SELECT * FROM long WHERE label IN (SELECT label FROM variable_catalog WHERE enabled) AND isfinite(value)),
met AS (
  SELECT i.incident_id, c.value, c.ts >= i.starts_at AS started
  FROM incidents i JOIN clean c ON c.source_id = i.source_id AND c.label = upper(trim(i.label))
   AND c.ts >= i.starts_at - INTERVAL 28 DAY AND (c.ts < i.starts_at OR i.ends_at IS NULL OR c.ts < i.ends_at)),
fences AS (
  SELECT incident_id, count(*) AS n_before, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM met WHERE NOT started GROUP BY ALL),
ranges AS (SELECT *, q1 - 3 * (q3 - q1) AS lower, q3 + 3 * (q3 - q1) AS upper FROM fences),
during AS (
  SELECT incident_id, count(*) AS n_during, count(*) FILTER (value < lower OR value > upper) AS n_outside
  FROM met LEFT JOIN ranges USING (incident_id) WHERE started GROUP BY ALL)
SELECT incident_id, coalesce(n_before, 0) AS n_before, lower, upper, coalesce(n_during, 0) AS n_during,
       CASE WHEN n_before > 0 THEN coalesce(n_outside, 0) END AS n_outside
FROM incidents LEFT JOIN ranges USING (incident_id) LEFT JOIN during USING (incident_id)
