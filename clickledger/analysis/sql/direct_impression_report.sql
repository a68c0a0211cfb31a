SELECT *, 100 * clicks::DOUBLE / nullif(impressions, 0) AS ctr,
       1000 * cost::DOUBLE / nullif(impressions, 0) AS cpm
FROM (
    SELECT year(stat_date)::INT AS year, month(stat_date)::INT AS month, device, placement,
           sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks, sum(cost) AS cost
    FROM (${unblocked_rows})
    WHERE feed = 'direct' AND stat_date <> DATE '2021-03-18'
    GROUP BY ALL
)
