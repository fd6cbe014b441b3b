-- Weekly usable score_var1 counts, thinned to about 30 rows per source.
WITH s AS (
  SELECT source_id, strftime(CAST(ts AS DATE), '%Y-%V') AS ts_index, CAST(count(*) AS BIGINT) AS value
  FROM observations
  WHERE ts IS NOT NULL AND score_var1 IS NOT NULL AND NOT isnan(score_var1)
  GROUP BY 1, 2),
p AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY source_id ORDER BY ts_index) AS INTEGER) AS position,
         count(*) OVER (PARTITION BY source_id) AS n
  FROM s)
SELECT source_id, ts_index, value, position FROM p
WHERE (position - 1) % (CASE WHEN n <= 30 THEN 1 ELSE CAST(round_even(n / 30.0, 0) AS INTEGER) END) = 0
