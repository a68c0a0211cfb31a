SELECT *, ${ratios}
FROM (
    SELECT stat_date, (isodow(stat_date) - 1)::INT AS dayweek, ${measure_sums}
    FROM (${facts})
    WHERE traffic_source ILIKE '%google%'
    GROUP BY stat_date
)
