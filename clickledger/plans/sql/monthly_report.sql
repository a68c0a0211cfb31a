SELECT *, ${ratios}
FROM (SELECT year, month, ${measure_sums} FROM (${build_facts}) GROUP BY ALL)
