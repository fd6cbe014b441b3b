-- Per source and variable: count, mean, extremes, exact median and 95th percentile of finite values.
WITH long AS (
  SELECT source_id, label, value FROM (
    UNPIVOT (SELECT source_id, ts,
                    score_var1 AS VAR1, score_var2 AS VAR2, score_var3 AS VAR3, score_var4 AS VAR4, score_var5 AS VAR5,
                    score_var6 AS VAR6, score_var7 AS VAR7, score_var8 AS VAR8, score_var9 AS VAR9
             FROM observations WHERE ts IS NOT NULL)
    ON VAR1, VAR2, VAR3, VAR4, VAR5, VAR6, VAR7, VAR8, VAR9 INTO NAME label VALUE value)
  WHERE value IS NOT NULL AND NOT isnan(value) AND abs(value) < 'Infinity'::DOUBLE
    AND label IN (SELECT label FROM variable_catalog WHERE enabled))
SELECT source_id, label, CAST(count(*) AS BIGINT) AS n, avg(value) AS mean, min(value) AS min, max(value) AS max,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.95) AS p95
FROM long GROUP BY 1, 2
