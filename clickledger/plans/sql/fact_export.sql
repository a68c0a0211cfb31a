SELECT * EXCLUDE (feed) REPLACE (cost::DECIMAL(18,2) AS cost), ${calendar_columns}, ${ratios}
FROM (${unblocked_rows})
WHERE stat_date <> DATE '2021-03-18'
