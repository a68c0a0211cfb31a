SELECT lower(campaign) AS campaign, sum(click_count)::BIGINT AS estimated_clicks,
       (sum(sum(click_count)) OVER ())::BIGINT AS total_clicks
FROM direct_spend
WHERE campaign IS NOT NULL AND click_count > 0
GROUP BY lower(campaign)
QUALIFY 200 * estimated_clicks::HUGEINT >= total_clicks
