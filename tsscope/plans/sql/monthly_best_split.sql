-- Best single rank-statistic split of each source's monthly score_var1 mean.
WITH m AS (
  SELECT source_id, strftime(CAST(ts AS DATE), '%Y-%m') AS ts_index,
         CAST(sum(CAST(score_var1 AS DECIMAL(38, 10))) AS DOUBLE) / count(*) AS value FROM observations
  WHERE ts IS NOT NULL AND score_var1 IS NOT NULL AND NOT isnan(score_var1)
  GROUP BY 1, 2),
r AS (
  SELECT source_id, ts_index, value,
         row_number() OVER (PARTITION BY source_id ORDER BY ts_index) AS k,
         count(*) OVER (PARTITION BY source_id) AS n,
         rank() OVER (PARTITION BY source_id ORDER BY value) + (count(*) OVER (PARTITION BY source_id, value) - 1) / 2.0 AS mid
  FROM m),
s AS (SELECT *, sum(mid) OVER (PARTITION BY source_id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sk FROM r),
z AS (SELECT source_id, ts_index, k,
             abs(sk - k * (n + 1) / 2.0) / sqrt(k * (n - k) * (n + 1) / 12.0) AS z
      FROM s WHERE n >= 4 AND k >= 2 AND k <= n - 2),
b AS (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY z DESC, k) AS o FROM z)
SELECT source_id, ts_index, CAST(k AS INTEGER) AS position, z AS statistic, z > 3.2 AS is_change FROM b WHERE o = 1
