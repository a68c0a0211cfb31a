WITH winners AS (
    SELECT * FROM direct_restatements
    QUALIFY row_number() OVER (
        PARTITION BY stat_date, campaign, device, traffic_source, placement, product
        ORDER BY loaded_at DESC, restatement_id DESC) = 1
),
current_rows AS (
    SELECT * FROM winners WHERE withdrawn IS NOT TRUE
    UNION ALL BY NAME
    SELECT * FROM direct_spend
    ANTI JOIN winners USING (stat_date, campaign, device, traffic_source, placement, product)
)
SELECT stat_date, campaign, device, traffic_source, placement, product,
       coalesce(sum(impression_count), 0)::BIGINT AS impressions,
       coalesce(sum(click_count), 0)::BIGINT AS clicks,
       coalesce(sum(cost_amount), 0)::DECIMAL(38,6) AS cost,
       restatement_id
FROM current_rows
WHERE stat_date || campaign || device || traffic_source || placement || product IS NOT NULL
GROUP BY ALL
