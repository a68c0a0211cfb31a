SELECT * FROM (
    SELECT ${valid_day} AS stat_date,
           replace(lower(campaign), '-flayt', '') AS campaign, lower(device) AS device,
           traffic_source, placement, product, clicks,
           (trunc(net_cost * 132) * 0.01)::DECIMAL(18,2) AS cost
    FROM (
        SELECT replace(stat_date, ' 00:00:00', '') AS date_text,
               campaign, device, traffic_source, placement, product,
               coalesce(sum(click_count), 0)::BIGINT AS clicks,
               coalesce(sum(net_cost), 0) AS net_cost
        FROM ga_spend
        WHERE contains(source_medium, 'google / cpc')
          AND campaign || device || traffic_source || placement || product IS NOT NULL
        GROUP BY stat_date, campaign, device, traffic_source, placement, product
    )
)
WHERE stat_date IS NOT NULL
