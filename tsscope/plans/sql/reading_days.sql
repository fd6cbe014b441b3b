-- Day of every reading with a time.
SELECT obs_id, source_id, ts, CAST(ts AS DATE) AS day FROM observations WHERE ts IS NOT NULL
