SELECT file_id, stat_date, campaign, device, traffic_source, placement, product,
       first_count AS impressions, second_count AS clicks, amount AS cost
FROM (${delivered_lines})
WHERE feed = 'direct' AND verdict = 'accepted'
