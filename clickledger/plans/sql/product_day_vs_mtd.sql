WITH recent AS (SELECT * FROM (${facts}) WHERE stat_date >= DATE '2021-03-01'),
d AS (
    SELECT *, ${ratios}
    FROM (
        SELECT stat_date, product, ${measure_sums}
        FROM recent WHERE stat_date = DATE '2021-03-17' GROUP BY ALL
    )
),
p AS (SELECT *, ${ratios} FROM (SELECT product, ${measure_sums} FROM recent GROUP BY ALL))
SELECT stat_date, product, ${comparison_columns}
FROM d FULL JOIN p USING (product)
