WITH accumulated AS (
    SELECT *, sum(cost) OVER so_far AS spent, sum(revenue) OVER so_far AS earned
    FROM (${campaign_days})
    WINDOW so_far AS (PARTITION BY campaign ORDER BY stat_date)
)
SELECT campaign, min(stat_date) FILTER (cost > 0) AS first_spend_date,
       min(stat_date) FILTER (spent > 0 AND earned::DECIMAL(38,2) >= spent) AS payback_date,
       (payback_date - first_spend_date)::INT AS days_to_payback,
       sum(cost) AS cost, sum(revenue)::BIGINT AS revenue
FROM accumulated
GROUP BY campaign
HAVING first_spend_date IS NOT NULL
