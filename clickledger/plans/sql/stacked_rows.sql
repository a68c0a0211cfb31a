-- The prepared rows of all feeds, with gaps filled and amounts truncated.
SELECT feed, stat_date, campaign,
       coalesce(device, '0') AS device, coalesce(traffic_source, '0') AS traffic_source,
       coalesce(placement, '0') AS placement, coalesce(product, '0') AS product,
       coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
       (trunc(coalesce(cost, 0) * 100) * 0.01)::DECIMAL(38,2) AS cost,
       coalesce(goals, 0) AS goals, coalesce(transactions, 0) AS transactions,
       trunc(coalesce(revenue, 0))::BIGINT AS revenue
FROM (
    SELECT 'direct' AS feed, * FROM (${prepare_direct_spend})
    UNION ALL BY NAME SELECT 'ga' AS feed, * FROM (${prepare_ga_spend})
    UNION ALL BY NAME SELECT 'crm' AS feed, * FROM (${prepare_crm_outcomes})
)
