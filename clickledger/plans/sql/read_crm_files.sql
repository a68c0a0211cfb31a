SELECT file_id, stat_date, campaign, device, traffic_source, placement, product,
       first_count AS goals, second_count AS transactions, amount AS revenue
FROM (${delivered_lines})
WHERE feed = 'crm' AND verdict = 'accepted'
