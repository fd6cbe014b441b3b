-- Late and early arrivals per source and reading day.
SELECT source_id, CAST(ts AS DATE) AS ts_index, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count_if((epoch_us(received_at) - epoch_us(ts)) / 1e6 > 86400) AS BIGINT) AS n_late,
       CAST(count_if(received_at < ts) AS BIGINT) AS n_early,
       max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_delay_s
FROM observations WHERE ts IS NOT NULL GROUP BY 1, 2
