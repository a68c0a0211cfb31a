SELECT *, ${ratios}
FROM (SELECT year, week, ${measure_sums} FROM (${build_facts}) GROUP BY ALL)
