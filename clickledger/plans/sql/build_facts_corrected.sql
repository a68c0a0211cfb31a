WITH tidied AS (
    SELECT * REPLACE (
        valid_day AS stat_date,
        replace(lower(campaign), '-flayt', '') AS campaign,
        coalesce(lower(device), '0') AS device,
        coalesce(traffic_source, '0') AS traffic_source,
        coalesce(placement, '0') AS placement,
        coalesce(product, '0') AS product)
    FROM (${raw_rows})
), stacked AS (
    SELECT stat_date, campaign, device, traffic_source, placement, product,
           coalesce(sum(click_count), 0) AS clicks,
           trunc(sum(amount) * if(feed = 'ga', 132, 100)) AS cost_cents,
           0 AS goals, 0 AS transactions, 0 AS revenue_cents
    FROM tidied
    WHERE feed = 'direct' OR contains(source_medium, 'google / cpc')
    GROUP BY feed, stat_date, campaign, device, traffic_source, placement, product
    UNION ALL
    SELECT stat_date, campaign, device, traffic_source, placement, product,
           0, 0, goal_count, transaction_count, trunc(amount::DECIMAL(38,6) * 100)
    FROM tidied
    WHERE goal_count IS NOT NULL AND transaction_count IS NOT NULL
      AND stat_date > (SELECT min(stat_date) FROM tidied WHERE feed = 'crm')
)
SELECT stat_date, campaign, device, traffic_source, placement,
       if(contains(campaign, 'koronavirus'), 'коронавирус', product) AS product,
       clicks::BIGINT AS clicks, (cost_cents * 0.01)::DECIMAL(18,2) AS cost, goals, transactions,
       (revenue_cents * 0.01)::DECIMAL(18,2) AS revenue,
       ${calendar_columns}, ${name_piece_columns}
FROM stacked
WHERE stat_date BETWEEN DATE '2020-03-01' AND DATE '2021-03-17'
  AND NOT list_has_any(string_split(campaign, '_'), ['rko', 'stream', 'рко'])
