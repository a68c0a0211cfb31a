WITH islands AS (
    SELECT *, stat_date - (row_number() OVER (PARTITION BY campaign ORDER BY stat_date))::INT AS island
    FROM (${campaign_days})
    WHERE cost > 0
)
SELECT campaign, (row_number() OVER (PARTITION BY campaign ORDER BY island))::INT AS flight_no,
       min(stat_date) AS start_date, max(stat_date) AS end_date, ${measure_sums}
FROM islands
GROUP BY campaign, island
