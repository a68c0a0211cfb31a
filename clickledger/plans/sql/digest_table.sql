WITH numbered (section_no, row_no, keys, figures) AS (
    SELECT 1, row_number() OVER (ORDER BY stat_date DESC),
           [stat_date::VARCHAR, dayweek::VARCHAR], ${figure_cells}
    FROM (${daily_report})
    UNION ALL
    SELECT 2, row_number() OVER (ORDER BY stat_date DESC),
           [stat_date::VARCHAR, dayweek::VARCHAR], ${figure_cells}
    FROM (${daily_yandex_report})
    UNION ALL
    SELECT 3, row_number() OVER (ORDER BY stat_date DESC),
           [stat_date::VARCHAR, dayweek::VARCHAR], ${figure_cells}
    FROM (SELECT * REPLACE (floor(cps)::DECIMAL(38,2) AS cps) FROM (${daily_google_report}))
    UNION ALL
    SELECT 4, row_number() OVER (ORDER BY week DESC, year),
           [year::VARCHAR, week::VARCHAR], ${figure_cells}
    FROM (${weekly_report})
    UNION ALL
    SELECT 5, row_number() OVER (ORDER BY month DESC, year),
           [year::VARCHAR, month::VARCHAR], ${figure_cells}
    FROM (${monthly_report})
    UNION ALL
    SELECT 6, row_number() OVER (ORDER BY traffic_source DESC), [traffic_source], ${figure_cells}
    FROM (SELECT * REPLACE (floor(cps)::DECIMAL(38,2) AS cps) FROM (${source_mtd_report}))
    UNION ALL
    SELECT 7, row_number() OVER (ORDER BY product),
           [stat_date::VARCHAR, product], ${comparison_cells}
    FROM (
        SELECT * REPLACE (floor(cps_x)::DECIMAL(38,2) AS cps_x, floor(cps_y)::DECIMAL(38,2) AS cps_y)
        FROM (${product_day_vs_mtd})
    )
    UNION ALL
    SELECT 8, row_number() OVER (ORDER BY cost DESC, traffic_source, campaign),
           [traffic_source, campaign], ${figure_cells}
    FROM (SELECT * REPLACE (floor(cps)::DECIMAL(38,2) AS cps) FROM (${unclassified_yesterday}))
    UNION ALL
    SELECT 9, row_number() OVER (
               ORDER BY stat_date DESC, campaign, device, traffic_source, placement, product),
           [stat_date::VARCHAR, year::VARCHAR, month::VARCHAR, week::VARCHAR, day::VARCHAR,
            dayweek::VARCHAR, campaign, device, traffic_source, placement, product],
           ${figure_cells}
    FROM (${detail_report})
)
${digest_rows}
