-- The raw rows of all feeds with their feed, their valid day and their money as amount.
SELECT *, ${valid_day} AS valid_day, coalesce(cost_amount, net_cost, revenue_amount, 0) AS amount
FROM (
    SELECT 'direct' AS feed, stat_date AS date_text, * FROM direct_spend
    UNION ALL BY NAME
    SELECT 'ga' AS feed, replace(stat_date, ' 00:00:00', '') AS date_text, * FROM ga_spend
    UNION ALL BY NAME
    SELECT 'crm' AS feed, stat_date AS date_text, * FROM crm_outcomes
)
