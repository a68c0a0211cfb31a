WITH corrected AS MATERIALIZED (${build_facts_corrected}),
this_month AS (SELECT * FROM corrected WHERE stat_date >= DATE '2021-03-01'),
yesterday AS (SELECT * FROM corrected WHERE stat_date = DATE '2021-03-17'),
sums AS (
    SELECT section_no, row_number() OVER (PARTITION BY section_no ORDER BY stat_date DESC) AS row_no,
           [stat_date::VARCHAR, dayweek::VARCHAR] AS keys, ${measure_sums_corrected}
    FROM corrected
    JOIN (VALUES (1, '%'), (2, '%yandex%'), (3, '%google%')) wanted (section_no, pattern)
      ON traffic_source ILIKE pattern
    GROUP BY section_no, stat_date, dayweek
    UNION ALL
    SELECT 4, row_number() OVER (ORDER BY isoyear(stat_date) DESC, week DESC),
           [isoyear(stat_date)::VARCHAR, week::VARCHAR], ${measure_sums_corrected}
    FROM corrected GROUP BY isoyear(stat_date), week
    UNION ALL
    SELECT 5, row_number() OVER (ORDER BY year DESC, month DESC),
           [year::VARCHAR, month::VARCHAR], ${measure_sums_corrected}
    FROM corrected GROUP BY year, month
    UNION ALL
    SELECT 6, row_number() OVER (ORDER BY traffic_source DESC),
           [traffic_source], ${measure_sums_corrected}
    FROM this_month GROUP BY traffic_source
    UNION ALL
    SELECT 8, row_number() OVER (ORDER BY sum(cost) DESC, traffic_source, campaign),
           [traffic_source, campaign], ${measure_sums_corrected}
    FROM yesterday WHERE lower(product) = 'нд' GROUP BY traffic_source, campaign
),
d AS (
    SELECT *, ${ratios_corrected}
    FROM (SELECT stat_date, product, ${measure_sums_corrected} FROM yesterday GROUP BY ALL)
),
p AS (
    SELECT *, ${ratios_corrected}
    FROM (SELECT product, ${measure_sums_corrected} FROM this_month GROUP BY ALL)
),
numbered (section_no, row_no, keys, figures) AS (
    SELECT section_no, row_no, keys, ${figure_cells} FROM (SELECT *, ${ratios_corrected} FROM sums)
    UNION ALL
    SELECT 7, row_number() OVER (ORDER BY product),
           [stat_date::VARCHAR, product], ${comparison_cells}
    FROM (SELECT stat_date, product, ${comparison_columns} FROM d FULL JOIN p USING (product))
    UNION ALL
    SELECT 9, row_number() OVER (ORDER BY traffic_source, campaign),
           [traffic_source, campaign], ${comparison_cells}
    FROM (${campaign_day_vs_7d_corrected})
)
${digest_rows}
