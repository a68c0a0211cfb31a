WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY feed, stat_date, campaign, device, traffic_source, placement, product,
                     source_medium, impression_count, click_count, cost_amount, net_cost
        ORDER BY loaded_at) > 1 AS is_repeat
    FROM (${raw_rows})
    WHERE feed <> 'crm'
)
SELECT feed, loaded_at::DATE AS load_date, count(*) AS row_count,
       count(*) FILTER (is_repeat) AS repeat_rows,
       coalesce(sum(click_count) FILTER (is_repeat), 0)::BIGINT AS repeat_clicks,
       coalesce(sum(amount) FILTER (is_repeat), 0)::DECIMAL(38,6) AS repeat_cost
FROM ranked
GROUP BY ALL
