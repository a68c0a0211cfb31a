SELECT * FROM (
    SELECT ${valid_day} AS stat_date,
           lower(campaign) AS campaign, lower(device) AS device, traffic_source, placement, product,
           impressions, clicks, cost
    FROM (
        SELECT stat_date AS date_text, campaign, device, traffic_source, placement, product,
               coalesce(sum(impression_count), 0)::BIGINT AS impressions,
               coalesce(sum(click_count), 0)::BIGINT AS clicks,
               coalesce(sum(cost_amount), 0)::DECIMAL(38,6) AS cost
        FROM direct_spend
        WHERE campaign || device || traffic_source || placement || product IS NOT NULL
        GROUP BY ALL
    )
)
WHERE stat_date IS NOT NULL
