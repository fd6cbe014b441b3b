-- Exact monthly quantiles of score_var2 (VAR2), linear interpolation, long form.
WITH v AS (
  SELECT source_id, strftime(CAST(ts AS DATE), '%Y-%m') AS ts_index, score_var2 AS x
  FROM observations
  WHERE ts IS NOT NULL AND score_var2 IS NOT NULL AND NOT isnan(score_var2)),
r AS (
  SELECT source_id, ts_index, x,
         row_number() OVER (PARTITION BY source_id, ts_index ORDER BY x) AS i,
         count(*) OVER (PARTITION BY source_id, ts_index) AS n
  FROM v),
p AS (SELECT * FROM (VALUES (0, 0.5, '50%'), (1, 0.75, '75%'), (2, 0.95, '95%'), (3, 0.98, '98%'), (4, 0.99, '99%')) t(pi, p, qp)),
t AS (
  SELECT DISTINCT source_id, ts_index, n, pi, p, qp,
         floor((n - 1) * p) + 1 AS j, (n - 1) * p - floor((n - 1) * p) AS g
  FROM r, p),
q AS (
  SELECT t.source_id, t.ts_index, t.qp, t.pi,
         max(CASE WHEN r.i = t.j THEN r.x END) AS lo,
         max(CASE WHEN r.i = t.j + 1 THEN r.x END) AS hi, t.g
  FROM t JOIN r ON r.source_id = t.source_id AND r.ts_index = t.ts_index AND r.i IN (t.j, t.j + 1)
  GROUP BY ALL)
SELECT source_id, ts_index, qp,
       CASE WHEN g = 0 OR lo = hi THEN lo ELSE (1 - g) * lo + g * hi END AS value
FROM q
WHERE NOT isnan(CASE WHEN g = 0 OR lo = hi THEN lo ELSE (1 - g) * lo + g * hi END)
ORDER BY source_id, ts_index, pi
