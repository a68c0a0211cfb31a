SELECT campaign, row_number() OVER ranking AS cost_rank, cost, goals,
       (sum(cost) OVER ranking)::DOUBLE / (sum(cost) OVER ())::DOUBLE AS cumulative_cost_share,
       (sum(goals) OVER ranking)::DOUBLE / nullif(sum(goals) OVER (), 0) AS cumulative_goal_share
FROM (SELECT campaign, ${measure_sums} FROM (${facts}) GROUP BY ALL)
WHERE cost > 0
WINDOW ranking AS (ORDER BY cost DESC, campaign)
