WITH covered AS (
    SELECT * FROM (${report_days})
    JOIN (${facts}) ON stat_date BETWEEN date_trunc('month', report_day) AND report_day
),
d AS (
    SELECT *, ${ratios}
    FROM (
        SELECT report_day, product, ${measure_sums}
        FROM covered WHERE stat_date = report_day GROUP BY ALL
    )
),
p AS (
    SELECT *, ${ratios} FROM (SELECT report_day, product, ${measure_sums} FROM covered GROUP BY ALL)
)
SELECT report_day, product, ${comparison_columns}
FROM p LEFT JOIN d USING (report_day, product)
