-- First day of each month key.
SELECT month_key, CAST(month_key || '-01' AS DATE) AS day
FROM (SELECT DISTINCT strftime(CAST(ts AS DATE), '%Y-%m') AS month_key FROM observations WHERE ts IS NOT NULL)
