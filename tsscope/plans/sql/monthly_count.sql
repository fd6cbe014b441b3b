-- Monthly count of usable score_var5 readings per source.
SELECT source_id, strftime(CAST(ts AS DATE), '%Y-%m') AS ts_index, CAST(count(*) AS BIGINT) AS value
FROM observations
WHERE ts IS NOT NULL AND score_var5 IS NOT NULL AND NOT isnan(score_var5)
GROUP BY 1, 2
