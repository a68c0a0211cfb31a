-- The five sums.
sum(clicks)::BIGINT AS clicks,
sum(cost)::DECIMAL(38,2) AS cost,
sum(goals)::BIGINT AS goals,
sum(transactions)::BIGINT AS transactions,
sum(revenue)::BIGINT AS revenue
