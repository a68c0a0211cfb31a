WITH dated AS (
    SELECT * REPLACE (${valid_day} AS stat_date)
    FROM (SELECT *, stat_date AS date_text FROM crm_outcomes)
)
SELECT stat_date, lower(campaign) AS campaign, device, traffic_source, placement, product,
       goal_count AS goals, transaction_count AS transactions, revenue_amount AS revenue
FROM dated
WHERE stat_date > (SELECT min(stat_date) FROM dated)
  AND goal_count IS NOT NULL AND transaction_count IS NOT NULL
