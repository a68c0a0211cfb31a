SELECT *, ${ratios}
FROM (
    SELECT traffic_source, campaign, ${measure_sums}
    FROM (${facts})
    WHERE stat_date = DATE '2021-03-17' AND product ILIKE '%нд%' AND product NOT ILIKE '%брендовые%'
    GROUP BY ALL
)
