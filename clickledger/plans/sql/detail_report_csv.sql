SELECT stat_date::VARCHAR AS stat_date, year::VARCHAR AS year, month::VARCHAR AS month,
       week::VARCHAR AS week, day::VARCHAR AS day, dayweek::VARCHAR AS dayweek,
       texts[1] AS campaign, texts[2] AS device, texts[3] AS traffic_source,
       texts[4] AS placement, texts[5] AS product,
       wholes[1] AS clicks, amounts[1] AS cost, wholes[2] AS goals, wholes[3] AS transactions,
       wholes[4] AS revenue, cpc, amounts[2] AS cr, wholes[5] AS cpo, wholes[6] AS cps,
       wholes[7] AS vps
FROM (
    SELECT *,
           [${windows_1251_text} FOR x IN [campaign, device, traffic_source, placement, product]] AS texts,
           [${whole_text} FOR x IN [clicks, goals, transactions, revenue, cpo, cps, vps]] AS wholes,
           [${cents_text} FOR x IN [cost, cr]] AS amounts
    FROM (${detail_report})
)
