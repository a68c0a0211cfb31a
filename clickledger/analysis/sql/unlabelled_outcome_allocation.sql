WITH cells AS (
    SELECT stat_date, campaign, device, traffic_source, placement, product,
           '0' IN (device, traffic_source, placement, product) AS incomplete, sum(clicks) AS clicks,
           sum(goals) * 1000000 AS goals, sum(transactions) * 1000000 AS transactions,
           sum(revenue) * 1000000 AS revenue
    FROM (${facts}) GROUP BY ALL
),
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM cells),
candidates AS (
    SELECT g.id, g.stat_date, g.campaign, c.device, c.traffic_source, c.placement, c.product,
           g.goals, g.transactions, g.revenue, sum(c.clicks) AS clicks
    FROM numbered g
    JOIN numbered c ON c.campaign = g.campaign AND c.stat_date BETWEEN g.stat_date - 6 AND g.stat_date
    WHERE g.incomplete AND NOT c.incomplete
      AND g.device IN ('0', c.device) AND g.traffic_source IN ('0', c.traffic_source)
      AND g.placement IN ('0', c.placement) AND g.product IN ('0', c.product)
    GROUP BY ALL HAVING sum(c.clicks) > 0
),
shares AS (
    SELECT *, goals * clicks // sum(clicks) OVER giver AS g,
           transactions * clicks // sum(clicks) OVER giver AS t,
           revenue * clicks // sum(clicks) OVER giver AS r,
           row_number() OVER (giver ORDER BY clicks DESC, device, traffic_source, placement, product) = 1 AS top
    FROM candidates WINDOW giver AS (PARTITION BY id)
),
credited AS (
    SELECT stat_date, campaign, device, traffic_source, placement, product,
           g + if(top, goals - sum(g) OVER giver, 0) AS g,
           t + if(top, transactions - sum(t) OVER giver, 0) AS t,
           r + if(top, revenue - sum(r) OVER giver, 0) AS r
    FROM shares WINDOW giver AS (PARTITION BY id)
    UNION ALL
    SELECT stat_date, campaign, device, traffic_source, placement, product, goals, transactions, revenue
    FROM numbered ANTI JOIN candidates USING (id)
)
SELECT stat_date, campaign, device, traffic_source, placement, product,
       (sum(g)::DECIMAL(30,0) * 0.000001)::DECIMAL(38,6) AS goals,
       (sum(t)::DECIMAL(30,0) * 0.000001)::DECIMAL(38,6) AS transactions,
       (sum(r)::DECIMAL(30,0) * 0.000001)::DECIMAL(38,6) AS revenue
FROM credited GROUP BY ALL HAVING sum(g) <> 0 OR sum(t) <> 0 OR sum(r) <> 0
