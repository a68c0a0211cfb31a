WITH recent AS (
    SELECT * FROM (${build_facts_corrected})
    WHERE stat_date >= DATE '2021-03-11' AND lower(product) <> 'нд'
),
d AS (
    SELECT *, ${ratios_corrected}
    FROM (
        SELECT traffic_source, campaign, ${measure_sums_corrected}
        FROM recent WHERE stat_date = DATE '2021-03-17' GROUP BY ALL
    )
),
p AS (
    SELECT *, ${ratios_corrected}
    FROM (SELECT traffic_source, campaign, ${measure_sums_corrected} FROM recent GROUP BY ALL)
)
SELECT traffic_source, campaign, ${comparison_columns}
FROM d FULL JOIN p USING (traffic_source, campaign)
