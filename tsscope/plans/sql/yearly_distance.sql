-- 1-Wasserstein distance between finite score_var1 values of 2023 and 2024 per source.
WITH s AS (
  SELECT source_id, CASE WHEN year(ts) = 2023 THEN 'left' ELSE 'right' END AS side, score_var1 AS v
  FROM observations
  WHERE ts IS NOT NULL AND year(ts) IN (2023, 2024)
    AND score_var1 IS NOT NULL AND NOT isnan(score_var1) AND abs(score_var1) < 'Infinity'::DOUBLE),
c AS (SELECT source_id, v, count_if(side = 'left') AS cl, count_if(side = 'right') AS cr FROM s GROUP BY 1, 2),
n AS (SELECT source_id, sum(cl) AS nl, sum(cr) AS nr FROM c GROUP BY 1),
w AS (SELECT source_id, v, sum(cl) OVER o AS ccl, sum(cr) OVER o AS ccr, lead(v) OVER o AS nv FROM c
      WINDOW o AS (PARTITION BY source_id ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT source_id, CAST(nl AS BIGINT) AS n_left, CAST(nr AS BIGINT) AS n_right,
       CASE WHEN nl > 0 AND nr > 0 THEN sum(coalesce(abs(ccl / nl - ccr / nr) * (nv - v), 0)) END AS distance
FROM w JOIN n USING (source_id) GROUP BY source_id, nl, nr
