SELECT feed, loaded_at::DATE AS load_date, hour(loaded_at)::INT AS load_hour, count(*) AS row_count,
       count(*) FILTER (valid_day IS NULL) AS bad_date_rows,
       count(*) FILTER (
           stat_date || campaign || device || traffic_source || placement || product IS NULL
       ) AS null_key_rows,
       count(*) FILTER (loaded_at >= valid_day + INTERVAL 33 HOUR) AS late_rows
FROM (${raw_rows})
GROUP BY ALL
