SELECT traffic_source, campaign,
       min(if(feed = 'crm', 'outcomes_only', 'spend_only')) AS mismatch, count(*) AS fact_rows,
       min(stat_date) AS first_date, max(stat_date) AS last_date,
       sum(cost) AS cost, sum(goals)::BIGINT AS goals, sum(revenue)::BIGINT AS revenue
FROM (${facts})
GROUP BY traffic_source, campaign
HAVING count(DISTINCT feed = 'crm') = 1
