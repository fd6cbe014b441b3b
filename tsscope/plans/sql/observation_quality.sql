-- Missing, NaN, infinite and usable counts per source and enabled variable (score_var1..9).
WITH long AS (
  SELECT o.source_id, o.ts, l.label,
         CASE l.label WHEN 'VAR1' THEN score_var1 WHEN 'VAR2' THEN score_var2 WHEN 'VAR3' THEN score_var3
                      WHEN 'VAR4' THEN score_var4 WHEN 'VAR5' THEN score_var5 WHEN 'VAR6' THEN score_var6
                      WHEN 'VAR7' THEN score_var7 WHEN 'VAR8' THEN score_var8 WHEN 'VAR9' THEN score_var9 END AS value
  FROM observations o
  CROSS JOIN (SELECT label FROM variable_catalog WHERE enabled AND label IN
              ('VAR1', 'VAR2', 'VAR3', 'VAR4', 'VAR5', 'VAR6', 'VAR7', 'VAR8', 'VAR9')) l)
SELECT source_id, label, CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(ts IS NULL) AS BIGINT) AS n_null_ts,
       CAST(count_if(value IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(value)) AS BIGINT) AS n_nan,
       CAST(count_if(isinf(value)) AS BIGINT) AS n_inf,
       CAST(count_if(value IS NOT NULL AND NOT isnan(value)) AS BIGINT) AS n_usable
FROM long GROUP BY 1, 2
