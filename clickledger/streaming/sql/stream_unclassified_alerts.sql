WITH accumulated AS (
    SELECT lower(campaign) AS campaign, loaded_at::DATE AS alert_date,
           sum(coalesce(cost_amount, 0)) OVER (
               PARTITION BY lower(campaign) ORDER BY loaded_at::DATE)::DECIMAL(38,6) AS cost_at_alert
    FROM direct_spend
    WHERE campaign IS NOT NULL AND product ILIKE '%нд%' AND product NOT ILIKE '%брендовые%'
)
SELECT DISTINCT ON (campaign) * FROM accumulated WHERE cost_at_alert >= 1000 ORDER BY alert_date
