-- Daily mean of score_var1 with its 1-based position in the source.
SELECT source_id, ts_index, value,
       CAST(row_number() OVER (PARTITION BY source_id ORDER BY ts_index) AS INTEGER) AS position
FROM (
  SELECT source_id, CAST(ts AS DATE) AS ts_index, avg(score_var1) AS value
  FROM observations
  WHERE ts IS NOT NULL AND score_var1 IS NOT NULL AND NOT isnan(score_var1)
  GROUP BY 1, 2
  HAVING NOT isnan(avg(score_var1)))
ORDER BY source_id, position
