-- Daily usable score_var1 count over expected volume, on the volume rows.
WITH x AS (
  SELECT source_id, CAST(ts AS DATE) AS day, count(*) AS n
  FROM observations
  WHERE ts IS NOT NULL AND score_var1 IS NOT NULL AND NOT isnan(score_var1)
  GROUP BY 1, 2)
SELECT v.source_id, v.day AS ts_index,
  CASE WHEN v.volume IS NULL THEN NULL
       WHEN isnan(v.volume) THEN CAST('NaN' AS DOUBLE)
       WHEN v.volume = 0 THEN CASE WHEN coalesce(x.n, 0) > 0 THEN CAST('Infinity' AS DOUBLE) ELSE CAST('NaN' AS DOUBLE) END
       ELSE coalesce(x.n, 0) / v.volume END AS value
FROM daily_volumes v LEFT JOIN x ON x.source_id = v.source_id AND x.day = v.day
