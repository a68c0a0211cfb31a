SELECT *, ${ratios}
FROM (
    SELECT traffic_source, ${measure_sums}
    FROM (${facts})
    WHERE stat_date >= DATE '2021-03-01'
    GROUP BY ALL
)
