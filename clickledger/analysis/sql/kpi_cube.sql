SELECT *, ${ratios}
FROM (
    SELECT date_trunc('month', stat_date)::DATE AS month_start,
           traffic_source, placement, device, product, ${measure_sums}
    FROM (${facts})
    GROUP BY CUBE (month_start, traffic_source, placement, device, product)
    HAVING count(*) > 0
)
