-- Monthly mean of every catalogued variable per source.
WITH long AS (
  SELECT source_id, ts, label, value FROM (
    UNPIVOT (SELECT source_id, ts,
                    score_var1 AS VAR1, score_var2 AS VAR2, score_var3 AS VAR3, score_var4 AS VAR4, score_var5 AS VAR5,
                    score_var6 AS VAR6, score_var7 AS VAR7, score_var8 AS VAR8, score_var9 AS VAR9
             FROM observations WHERE ts IS NOT NULL)
    ON VAR1, VAR2, VAR3, VAR4, VAR5, VAR6, VAR7, VAR8, VAR9 INTO NAME label VALUE value)
  WHERE value IS NOT NULL AND NOT isnan(value)
    AND label IN (SELECT label FROM variable_catalog WHERE enabled))
SELECT source_id, label, strftime(CAST(ts AS DATE), '%Y-%m') AS ts_index, avg(value) AS value
FROM long GROUP BY 1, 2, 3
HAVING NOT isnan(avg(value))
