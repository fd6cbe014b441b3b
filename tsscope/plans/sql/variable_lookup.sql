-- Catalogue labels with presence and usable counts (score_var1..9 exist; score_var10 does not).
WITH c AS (
  SELECT column_name, usable_rows FROM (
    UNPIVOT (SELECT
      CAST(count_if(score_var1 IS NOT NULL AND NOT isnan(score_var1)) AS BIGINT) AS score_var1,
      CAST(count_if(score_var2 IS NOT NULL AND NOT isnan(score_var2)) AS BIGINT) AS score_var2,
      CAST(count_if(score_var3 IS NOT NULL AND NOT isnan(score_var3)) AS BIGINT) AS score_var3,
      CAST(count_if(score_var4 IS NOT NULL AND NOT isnan(score_var4)) AS BIGINT) AS score_var4,
      CAST(count_if(score_var5 IS NOT NULL AND NOT isnan(score_var5)) AS BIGINT) AS score_var5,
      CAST(count_if(score_var6 IS NOT NULL AND NOT isnan(score_var6)) AS BIGINT) AS score_var6,
      CAST(count_if(score_var7 IS NOT NULL AND NOT isnan(score_var7)) AS BIGINT) AS score_var7,
      CAST(count_if(score_var8 IS NOT NULL AND NOT isnan(score_var8)) AS BIGINT) AS score_var8,
      CAST(count_if(score_var9 IS NOT NULL AND NOT isnan(score_var9)) AS BIGINT) AS score_var9
      FROM observations)
    ON COLUMNS(*) INTO NAME column_name VALUE usable_rows))
SELECT v.label, v.column_name, c.usable_rows IS NOT NULL AS present, v.enabled, c.usable_rows
FROM variable_catalog v LEFT JOIN c ON c.column_name = v.column_name
