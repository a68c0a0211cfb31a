WITH s AS (SELECT year, month, traffic_source, ${measure_sums} FROM (${build_facts}) GROUP BY ALL),
c AS (
    SELECT year, month, traffic_source, ${measure_sums_corrected}
    FROM (${build_facts_corrected}) GROUP BY ALL
)
SELECT year, month, traffic_source,
       coalesce(s.clicks, 0) AS clicks, coalesce(s.cost, 0) AS cost,
       coalesce(s.goals, 0) AS goals, coalesce(s.revenue, 0) AS revenue,
       coalesce(c.clicks, 0) - coalesce(s.clicks, 0) AS clicks_change,
       coalesce(c.cost, 0) - coalesce(s.cost, 0) AS cost_change,
       coalesce(c.goals, 0) - coalesce(s.goals, 0) AS goals_change,
       coalesce(c.revenue, 0) - coalesce(s.revenue, 0) AS revenue_change
FROM s FULL JOIN c USING (year, month, traffic_source)
