SELECT valid_day AS stat_date, lower(campaign) AS campaign,
       CASE WHEN count(DISTINCT feed) = 2 THEN 'both'
            WHEN min(feed) = 'direct' THEN 'spend_only' ELSE 'outcomes_only' END AS sides,
       coalesce(sum(click_count), 0)::BIGINT AS clicks,
       coalesce(sum(cost_amount), 0)::DECIMAL(38,6) AS cost,
       coalesce(sum(goal_count), 0)::BIGINT AS goals,
       coalesce(sum(transaction_count), 0)::BIGINT AS transactions,
       coalesce(sum(revenue_amount), 0)::DECIMAL(38,6) AS revenue
FROM (${raw_rows})
WHERE feed <> 'ga' AND valid_day IS NOT NULL AND campaign IS NOT NULL
  AND traffic_source ILIKE '%yandex%'
GROUP BY valid_day, lower(campaign)
