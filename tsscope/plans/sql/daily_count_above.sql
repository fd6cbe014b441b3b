-- Daily count of score_var1 >= 900 per source, zeros kept.
SELECT source_id, CAST(ts AS DATE) AS ts_index, CAST(count_if(score_var1 >= 900) AS BIGINT) AS value
FROM observations
WHERE ts IS NOT NULL AND score_var1 IS NOT NULL AND NOT isnan(score_var1)
GROUP BY 1, 2
