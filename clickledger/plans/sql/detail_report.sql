SELECT *, ${ratios}
FROM (
    SELECT stat_date, year, month, week, week AS day, dayweek,
           campaign, device, traffic_source, placement, product, ${measure_sums}
    FROM (${build_facts})
    GROUP BY ALL
)
