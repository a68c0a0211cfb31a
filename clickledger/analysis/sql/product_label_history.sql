WITH labels AS (
    SELECT campaign, stat_date, product
    FROM (${facts})
    WHERE product <> '0'
    GROUP BY campaign, stat_date, product
    QUALIFY row_number() OVER (PARTITION BY campaign, stat_date ORDER BY sum(cost) DESC, product) = 1
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY campaign ORDER BY stat_date)
              - row_number() OVER (PARTITION BY campaign, product ORDER BY stat_date) AS island
    FROM labels
)
SELECT campaign, min(stat_date) AS valid_from,
       lead(min(stat_date)) OVER (PARTITION BY campaign ORDER BY min(stat_date)) AS valid_to,
       product, count(*) AS days_seen
FROM islands
GROUP BY campaign, product, island
