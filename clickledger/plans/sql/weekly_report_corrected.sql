SELECT *, ${ratios_corrected}
FROM (
    SELECT isoyear(stat_date)::INT AS iso_year, week, ${measure_sums_corrected}
    FROM (${build_facts_corrected})
    GROUP BY ALL
)
