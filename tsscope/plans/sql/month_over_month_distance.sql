-- 1-Wasserstein distance between each month's finite score_var1 values and the previous month's, per source.
WITH r AS (
  SELECT source_id, CAST(date_trunc('month', CAST(ts AS DATE)) AS DATE) AS m, score_var1 AS v
  FROM observations
  WHERE ts IS NOT NULL AND score_var1 IS NOT NULL AND NOT isnan(score_var1) AND abs(score_var1) < 'Infinity'::DOUBLE),
s AS (
  SELECT source_id, strftime(m, '%Y-%m') AS k, 'right' AS side, v FROM r
  UNION ALL
  SELECT source_id, strftime(CAST(m + INTERVAL 1 MONTH AS DATE), '%Y-%m') AS k, 'left' AS side, v FROM r),
c AS (SELECT source_id, k, v, count_if(side = 'left') AS cl, count_if(side = 'right') AS cr FROM s GROUP BY 1, 2, 3),
n AS (SELECT source_id, k, sum(cl) AS nl, sum(cr) AS nr FROM c GROUP BY 1, 2),
w AS (SELECT source_id, k, v, sum(cl) OVER o AS ccl, sum(cr) OVER o AS ccr, lead(v) OVER o AS nv FROM c
      WINDOW o AS (PARTITION BY source_id, k ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT source_id, k AS ts_index, CAST(nl AS BIGINT) AS n_left, CAST(nr AS BIGINT) AS n_right,
       sum(coalesce(abs(ccl / nl - ccr / nr) * (nv - v), 0)) AS distance
FROM w JOIN n USING (source_id, k) WHERE nl > 0 AND nr > 0 GROUP BY source_id, k, nl, nr
