WITH weeks AS (
    SELECT campaign, date_trunc('week', stat_date)::DATE AS week_start, ${measure_sums}
    FROM (${facts}) GROUP BY ALL
)
SELECT w.campaign, w.week_start, w.cost, w.goals,
       p.cost AS previous_cost, p.goals AS previous_goals,
       CASE WHEN p.cost > 0 THEN 100 * (w.cost - p.cost)::DOUBLE / p.cost::DOUBLE END AS cost_change_pct
FROM weeks w
LEFT JOIN weeks p ON p.campaign = w.campaign AND p.week_start = w.week_start - 7
