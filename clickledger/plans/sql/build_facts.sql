SELECT stat_date, campaign, device, traffic_source, placement, product,
       clicks, cost::DECIMAL(18,2) AS cost, goals, transactions, revenue,
       ${calendar_columns}, ${name_piece_columns}
FROM (${facts})
