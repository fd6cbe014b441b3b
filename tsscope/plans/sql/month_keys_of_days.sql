-- Month key of every distinct reading day.
SELECT day, strftime(day, '%Y-%m') AS month_key
FROM (SELECT DISTINCT CAST(ts AS DATE) AS day FROM observations WHERE ts IS NOT NULL)
