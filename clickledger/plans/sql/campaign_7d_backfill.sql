WITH covered AS (
    SELECT * FROM (${report_days})
    JOIN (${facts}) ON stat_date BETWEEN report_day - 6 AND report_day
    WHERE product NOT ILIKE '%нд%'
),
d AS (
    SELECT *, ${ratios}
    FROM (
        SELECT report_day, traffic_source, campaign, ${measure_sums}
        FROM covered WHERE stat_date = report_day GROUP BY ALL
    )
),
p AS (
    SELECT *, ${ratios}
    FROM (SELECT report_day, traffic_source, campaign, ${measure_sums} FROM covered GROUP BY ALL)
)
SELECT report_day, traffic_source, campaign, ${comparison_columns}
FROM p LEFT JOIN d USING (report_day, traffic_source, campaign)
