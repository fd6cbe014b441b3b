-- Whole series store over current readings: day, week and month buckets; mean, count, count_above, count_equal.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY received_at DESC, file_name DESC) AS rn FROM observations)
  WHERE rn = 1 AND ts IS NOT NULL),
cat AS (SELECT label, coalesce(threshold, 900) AS thr, coalesce(target, 900) AS tgt FROM variable_catalog
        WHERE enabled AND label IN ('VAR1', 'VAR2', 'VAR3', 'VAR4', 'VAR5', 'VAR6', 'VAR7', 'VAR8', 'VAR9')),
long AS (
  SELECT c.source_id, CAST(c.ts AS DATE) AS d, k.label, k.thr, k.tgt,
         CASE k.label WHEN 'VAR1' THEN score_var1 WHEN 'VAR2' THEN score_var2 WHEN 'VAR3' THEN score_var3
                      WHEN 'VAR4' THEN score_var4 WHEN 'VAR5' THEN score_var5 WHEN 'VAR6' THEN score_var6
                      WHEN 'VAR7' THEN score_var7 WHEN 'VAR8' THEN score_var8 WHEN 'VAR9' THEN score_var9 END AS value
  FROM cur c CROSS JOIN cat k),
b AS (
  SELECT source_id, label, 'day' AS freq, strftime(d, '%Y-%m-%d') AS ts_index, value, thr, tgt FROM long
  UNION ALL SELECT source_id, label, 'week', strftime(d, '%Y-%V'), value, thr, tgt FROM long
  UNION ALL SELECT source_id, label, 'month', strftime(d, '%Y-%m'), value, thr, tgt FROM long),
a AS (
  SELECT source_id, label, freq, ts_index, avg(value) AS mean, CAST(count(*) AS DOUBLE) AS count,
         CAST(count_if(value >= thr) AS DOUBLE) AS count_above, CAST(count_if(value = tgt) AS DOUBLE) AS count_equal
  FROM b WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2, 3, 4)
SELECT source_id, label, freq, agg, ts_index, value FROM (
  UNPIVOT a ON mean, count, count_above, count_equal INTO NAME agg VALUE value)
WHERE NOT isnan(value)
