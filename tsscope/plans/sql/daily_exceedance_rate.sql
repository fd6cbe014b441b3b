-- Daily share of usable score_var1 readings >= 900.
SELECT source_id, CAST(ts AS DATE) AS ts_index, count_if(score_var1 >= 900) / count(*) AS value
FROM observations
WHERE ts IS NOT NULL AND score_var1 IS NOT NULL AND NOT isnan(score_var1)
GROUP BY 1, 2
