-- Plotting date of each week key: 1 January of its year plus 7 x week days.
SELECT week_key,
       CAST(make_date(CAST(substr(week_key, 1, 4) AS INTEGER), 1, 1)
            + INTERVAL (7 * CAST(substr(week_key, 6, 2) AS INTEGER)) DAY AS DATE) AS day
FROM (SELECT DISTINCT strftime(CAST(ts AS DATE), '%Y-%V') AS week_key FROM observations WHERE ts IS NOT NULL)
