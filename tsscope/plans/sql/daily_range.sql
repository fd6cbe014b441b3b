-- Daily max minus min of score_var5 per source; NaN results dropped.
SELECT source_id, ts_index, value FROM (
  SELECT source_id, CAST(ts AS DATE) AS ts_index, max(score_var5) - min(score_var5) AS value
  FROM observations
  WHERE ts IS NOT NULL AND score_var5 IS NOT NULL AND NOT isnan(score_var5)
  GROUP BY 1, 2)
WHERE NOT isnan(value)
ORDER BY source_id, ts_index
