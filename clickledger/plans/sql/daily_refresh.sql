SELECT output_name, row_count,
       if(output_name = 'digest_table', NULL, coalesce(cost, 0))::DECIMAL(38,2) AS total_cost
FROM (
    SELECT 'fact_export', count(*), sum(cost) FROM (${fact_export})
    UNION ALL SELECT 'daily_report', count(*), sum(cost) FROM (${daily_report})
    UNION ALL SELECT 'daily_yandex_report', count(*), sum(cost) FROM (${daily_yandex_report})
    UNION ALL SELECT 'daily_google_report', count(*), sum(cost) FROM (${daily_google_report})
    UNION ALL SELECT 'source_mtd_report', count(*), sum(cost) FROM (${source_mtd_report})
    UNION ALL SELECT 'product_day_vs_mtd', count(*), sum(cost_y) FROM (${product_day_vs_mtd})
    UNION ALL SELECT 'unclassified_yesterday', count(*), sum(cost) FROM (${unclassified_yesterday})
    UNION ALL SELECT 'weekly_report', count(*), sum(cost) FROM (${weekly_report})
    UNION ALL SELECT 'monthly_report', count(*), sum(cost) FROM (${monthly_report})
    UNION ALL SELECT 'campaign_day_vs_7d', count(*), sum(cost_y) FROM (${campaign_day_vs_7d})
    UNION ALL SELECT 'detail_report', count(*), sum(cost) FROM (${detail_report})
    UNION ALL SELECT 'digest_table', count(*), NULL FROM (${digest_table})
) outputs (output_name, row_count, cost)
