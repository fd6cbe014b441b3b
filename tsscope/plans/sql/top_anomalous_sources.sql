-- Ten sources with the most score_var2 interquartile outliers (k = 3).
WITH s AS (SELECT source_id, score_var2 AS value FROM observations
           WHERE ts IS NOT NULL AND score_var2 IS NOT NULL AND NOT isnan(score_var2) AND abs(score_var2) < 'Infinity'::DOUBLE),
f AS (SELECT source_id, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM s GROUP BY 1),
c AS (SELECT source_id, CAST(count_if(value < q1 - 3 * (q3 - q1) OR value > q3 + 3 * (q3 - q1)) AS BIGINT) AS n_anomalies,
             CAST(count(*) AS BIGINT) AS n_values
      FROM s JOIN f USING (source_id) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_anomalies DESC, source_id) AS INTEGER) AS rank, source_id, n_anomalies, n_values
FROM c ORDER BY rank LIMIT 10
