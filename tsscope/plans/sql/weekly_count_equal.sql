-- Weekly count of score_var7 = 900 per source, zeros kept.
SELECT source_id, strftime(CAST(ts AS DATE), '%Y-%V') AS ts_index, CAST(count_if(score_var7 = 900) AS BIGINT) AS value
FROM observations
WHERE ts IS NOT NULL AND score_var7 IS NOT NULL AND NOT isnan(score_var7)
GROUP BY 1, 2
