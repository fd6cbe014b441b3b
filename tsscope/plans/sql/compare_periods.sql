-- Per comparison request: 1-Wasserstein distance between the label's finite values in two periods of one source.
WITH long AS (
  SELECT source_id, ts, label, value FROM (
    UNPIVOT (SELECT source_id, ts,
                    score_var1 AS VAR1, score_var2 AS VAR2, score_var3 AS VAR3, score_var4 AS VAR4, score_var5 AS VAR5,
                    score_var6 AS VAR6, score_var7 AS VAR7, score_var8 AS VAR8, score_var9 AS VAR9
             FROM observations WHERE ts IS NOT NULL)
    ON VAR1, VAR2, VAR3, VAR4, VAR5, VAR6, VAR7, VAR8, VAR9 INTO NAME label VALUE value)
  WHERE value IS NOT NULL AND NOT isnan(value) AND abs(value) < 'Infinity'::DOUBLE
    AND label IN (SELECT label FROM variable_catalog)),
s AS (
  SELECT q.request_id, 'left' AS side, l.value AS v FROM comparisons q JOIN long l
    ON l.source_id = q.source_id AND l.label = q.label
   AND (q.left_start IS NULL OR l.ts >= q.left_start) AND (q.left_end IS NULL OR l.ts < q.left_end)
  UNION ALL
  SELECT q.request_id, 'right' AS side, l.value AS v FROM comparisons q JOIN long l
    ON l.source_id = q.source_id AND l.label = q.label
   AND (q.right_start IS NULL OR l.ts >= q.right_start) AND (q.right_end IS NULL OR l.ts < q.right_end)),
c AS (SELECT request_id, v, count_if(side = 'left') AS cl, count_if(side = 'right') AS cr FROM s GROUP BY 1, 2),
n AS (SELECT request_id, sum(cl) AS nl, sum(cr) AS nr FROM c GROUP BY 1),
w AS (SELECT request_id, v, sum(cl) OVER o AS ccl, sum(cr) OVER o AS ccr, lead(v) OVER o AS nv FROM c
      WINDOW o AS (PARTITION BY request_id ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (SELECT request_id, nl, nr,
             CASE WHEN nl > 0 AND nr > 0 THEN sum(coalesce(abs(ccl / nl - ccr / nr) * (nv - v), 0)) END AS distance
      FROM w JOIN n USING (request_id) GROUP BY request_id, nl, nr)
SELECT q.request_id, CAST(coalesce(d.nl, 0) AS BIGINT) AS n_left, CAST(coalesce(d.nr, 0) AS BIGINT) AS n_right, d.distance
FROM comparisons q LEFT JOIN d USING (request_id)
