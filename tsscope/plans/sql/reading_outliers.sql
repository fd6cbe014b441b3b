-- score_var8 readings outside their source's interquartile fences (k = 3) over finite values.
WITH s AS (SELECT obs_id, source_id, ts, score_var8 AS value FROM observations
           WHERE ts IS NOT NULL AND score_var8 IS NOT NULL AND NOT isnan(score_var8) AND abs(score_var8) < 'Infinity'::DOUBLE),
f AS (SELECT source_id, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM s GROUP BY 1)
SELECT s.obs_id, s.source_id, s.ts, s.value, q1 - 3 * (q3 - q1) AS lower, q3 + 3 * (q3 - q1) AS upper,
       s.value < q1 - 3 * (q3 - q1) OR s.value > q3 + 3 * (q3 - q1) AS is_anomaly
FROM s JOIN f USING (source_id)
