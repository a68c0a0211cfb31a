SELECT *, ${ratios}
FROM (
    SELECT year, month, product,
           (row_number() OVER (
               PARTITION BY year, month, product ORDER BY sum(cost) DESC, campaign))::INT AS cost_rank,
           campaign, ${measure_sums}
    FROM (${build_facts})
    GROUP BY year, month, product, campaign
)
WHERE cost_rank <= 5
