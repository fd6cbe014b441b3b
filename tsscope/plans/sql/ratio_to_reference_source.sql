-- Each source's daily score_var1 mean over source 1's, on source 1's days.
WITH d AS (
  SELECT source_id, CAST(ts AS DATE) AS day, avg(score_var1) AS m
  FROM observations
  WHERE ts IS NOT NULL AND score_var1 IS NOT NULL AND NOT isnan(score_var1)
  GROUP BY 1, 2 HAVING NOT isnan(avg(score_var1))),
r AS (SELECT day, m AS y FROM d WHERE source_id = 1),
s AS (SELECT DISTINCT source_id FROM d)
SELECT s.source_id, r.day AS ts_index,
  CASE WHEN r.y = 0 THEN CASE WHEN coalesce(d.m, 0) > 0 THEN CAST('Infinity' AS DOUBLE)
                              WHEN coalesce(d.m, 0) < 0 THEN CAST('-Infinity' AS DOUBLE)
                              ELSE CAST('NaN' AS DOUBLE) END
       ELSE coalesce(d.m, 0) / r.y END AS value
FROM s CROSS JOIN r LEFT JOIN d ON d.source_id = s.source_id AND d.day = r.day
