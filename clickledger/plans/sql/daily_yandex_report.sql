SELECT * REPLACE ((trunc(vps * 10) * 0.1)::DECIMAL(38,2) AS vps)
FROM (
    SELECT *, ${ratios}
    FROM (
        SELECT stat_date, (isodow(stat_date) - 1)::INT AS dayweek, ${measure_sums}
        FROM (${facts})
        WHERE traffic_source ILIKE '%yandex%'
        GROUP BY stat_date
    )
)
