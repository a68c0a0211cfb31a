WITH calendar AS (SELECT unnest(['direct', 'ga', 'crm']) AS feed, report_day FROM (${report_days}))
SELECT calendar.feed, report_day AS stat_date, count(loaded_at) AS row_count,
       count(*) FILTER (loaded_at >= report_day + INTERVAL 33 HOUR) AS late_rows,
       max(loaded_at::DATE - report_day)::INT AS max_delay_days
FROM calendar
LEFT JOIN (${raw_rows}) raw ON raw.feed = calendar.feed AND valid_day = report_day
GROUP BY calendar.feed, report_day
