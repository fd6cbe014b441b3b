-- Exact repeats, corrected readings and correction delay per source.
WITH d AS (SELECT *, count(*) AS copies FROM observations GROUP BY ALL),
r AS (SELECT source_id, obs_id, count(*) AS versions, sum(copies) AS n,
             (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1e6 AS delay
      FROM d GROUP BY 1, 2)
SELECT source_id, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_readings,
       CAST(sum(n) - sum(versions) AS BIGINT) AS n_exact_repeats, CAST(count_if(versions >= 2) AS BIGINT) AS n_corrected,
       coalesce(max(delay), 0.0) AS max_correction_delay_s
FROM r GROUP BY 1
