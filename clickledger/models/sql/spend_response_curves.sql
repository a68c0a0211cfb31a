SELECT product, count(*) AS observations,
       regr_slope(ln(goals), ln(cost)) AS elasticity,
       exp(regr_intercept(ln(goals), ln(cost))) AS base_goals,
       regr_r2(ln(goals), ln(cost)) AS r_squared
FROM (
    SELECT product, campaign, date_trunc('week', stat_date), ${measure_sums}
    FROM (${facts}) GROUP BY ALL
)
WHERE cost > 0 AND goals > 0
GROUP BY product
HAVING count(*) >= 10 AND count(DISTINCT cost) > 1 AND count(DISTINCT goals) > 1
