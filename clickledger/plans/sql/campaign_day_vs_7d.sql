WITH recent AS (
    SELECT * FROM (${facts}) WHERE stat_date >= DATE '2021-03-11' AND product NOT ILIKE '%нд%'
),
d AS (
    SELECT *, ${ratios}
    FROM (
        SELECT traffic_source, campaign, ${measure_sums}
        FROM recent WHERE stat_date = DATE '2021-03-17' GROUP BY ALL
    )
),
p AS (
    SELECT *, ${ratios}
    FROM (SELECT traffic_source, campaign, ${measure_sums} FROM recent GROUP BY ALL)
)
SELECT traffic_source, campaign, ${comparison_columns}
FROM d FULL JOIN p USING (traffic_source, campaign)
