-- Calendar days without a reading strictly inside each source's span.
WITH d AS (SELECT DISTINCT source_id, CAST(ts AS DATE) AS day FROM observations WHERE ts IS NOT NULL),
s AS (SELECT source_id, min(day) AS lo, max(day) AS hi FROM d GROUP BY 1),
g AS (SELECT source_id, CAST(unnest(generate_series(lo + 1, hi - 1, INTERVAL 1 DAY)) AS DATE) AS day
      FROM s WHERE hi - lo >= 2)
SELECT source_id, day FROM g ANTI JOIN d USING (source_id, day)
