-- Source days delivering under half of a finite positive expected volume.
WITH x AS (
  SELECT source_id, CAST(ts AS DATE) AS day, count(*) AS n FROM observations WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT v.source_id, v.day AS ts_index, CAST(coalesce(x.n, 0) AS BIGINT) AS delivered, v.volume,
       coalesce(x.n, 0) / v.volume AS ratio
FROM daily_volumes v LEFT JOIN x ON x.source_id = v.source_id AND x.day = v.day
WHERE v.volume IS NOT NULL AND NOT isnan(v.volume) AND v.volume > 0 AND v.volume < CAST('Infinity' AS DOUBLE)
  AND coalesce(x.n, 0) / v.volume < 0.5
