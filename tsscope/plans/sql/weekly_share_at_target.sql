-- Weekly share of usable score_var7 readings equal to 900 per source.
SELECT source_id, strftime(CAST(ts AS DATE), '%Y-%V') AS ts_index, count_if(score_var7 = 900) / count(*) AS value
FROM observations WHERE ts IS NOT NULL AND score_var7 IS NOT NULL AND NOT isnan(score_var7)
GROUP BY 1, 2
