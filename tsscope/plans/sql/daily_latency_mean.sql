-- Daily mean of score_var2 per source, infinities included, NaN means dropped.
SELECT source_id, CAST(ts AS DATE) AS ts_index, avg(score_var2) AS value FROM observations
WHERE ts IS NOT NULL AND score_var2 IS NOT NULL AND NOT isnan(score_var2)
GROUP BY 1, 2 HAVING NOT isnan(avg(score_var2)) ORDER BY 1, 2
