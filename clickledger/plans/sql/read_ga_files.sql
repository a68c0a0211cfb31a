SELECT file_id, stat_date, campaign, device, traffic_source, placement, product, source_medium,
       first_count AS impressions, second_count AS clicks, amount AS net_cost
FROM (${delivered_lines})
WHERE feed = 'ga' AND verdict = 'accepted'
