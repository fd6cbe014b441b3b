-- Daily usable score_var3 counts with a centred 7-row rolling mean.
WITH s AS (
  SELECT source_id, CAST(ts AS DATE) AS ts_index, CAST(count(*) AS BIGINT) AS value
  FROM observations
  WHERE ts IS NOT NULL AND score_var3 IS NOT NULL AND NOT isnan(score_var3)
  GROUP BY 1, 2)
SELECT source_id, ts_index, value,
  CASE WHEN count(*) OVER w = 7 THEN avg(value) OVER w END AS rolling_mean
FROM s
WINDOW w AS (PARTITION BY source_id ORDER BY ts_index ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
