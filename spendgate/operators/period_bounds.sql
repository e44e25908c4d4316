-- Day, Monday-based week and calendar month of every logged UTC date.
WITH d AS (SELECT DISTINCT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS usage_date FROM request_log)
SELECT usage_date, 'day' AS period, usage_date AS period_start, CAST(usage_date + INTERVAL 1 DAY AS DATE) AS period_end FROM d
UNION ALL
SELECT usage_date, 'week', CAST(date_trunc('week', usage_date) AS DATE), CAST(date_trunc('week', usage_date) + INTERVAL 7 DAY AS DATE) FROM d
UNION ALL
SELECT usage_date, 'month', CAST(date_trunc('month', usage_date) AS DATE), CAST(date_trunc('month', usage_date) + INTERVAL 1 MONTH AS DATE) FROM d
