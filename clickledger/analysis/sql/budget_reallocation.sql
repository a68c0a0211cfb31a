-- Passes the excess on step by step, until the rate per goal stops rising.
WITH RECURSIVE campaigns AS MATERIALIZED (
    SELECT product, campaign, sum(cost) AS cost, sum(goals)::BIGINT AS goals
    FROM (${facts})
    WHERE stat_date >= DATE '2021-03-01'
    GROUP BY ALL
    HAVING sum(cost) > 0 AND sum(goals) > 0
),
rates (product, rate) AS (
    SELECT product, sum(cost)::DOUBLE / sum(goals) FROM campaigns GROUP BY product
    UNION ALL
    SELECT product,
           sum(if(2 * cost < rate * goals, -cost, cost))::DOUBLE
               / sum(if(2 * cost < rate * goals, 0, goals)) AS next_rate
    FROM campaigns JOIN rates USING (product)
    GROUP BY product, rate
    HAVING next_rate > rate
)
SELECT product, campaign, cost, goals, least(2 * cost::DOUBLE, max(rate) * goals) AS proposed_cost
FROM campaigns JOIN rates USING (product)
GROUP BY product, campaign, cost, goals
