SELECT texts[1] AS traffic_source, texts[2] AS campaign,
       on_day[1] AS clicks_x, amounts[1] AS cost_x, on_day[2] AS goals_x, cpc_x,
       amounts[2] AS cr_x, on_day[3] AS cpo_x, on_day[4] AS cps_x,
       in_period[1] AS clicks_y, amounts[3] AS cost_y, in_period[2] AS goals_y,
       in_period[3] AS transactions_y, in_period[4] AS revenue_y, cpc_y, amounts[4] AS cr_y,
       in_period[5] AS cpo_y, in_period[6] AS cps_y, in_period[7] AS vps_y
FROM (
    SELECT *,
           [${windows_1251_text} FOR x IN [traffic_source, campaign]] AS texts,
           [${whole_text} FOR x IN [clicks_x, goals_x, cpo_x, floor(cps_x)::DECIMAL(38,2)]] AS on_day,
           [${whole_text} FOR x IN [clicks_y, goals_y, transactions_y, revenue_y, cpo_y,
                                    floor(cps_y)::DECIMAL(38,2), vps_y]] AS in_period,
           [${cents_text} FOR x IN [cost_x, cr_x, cost_y, cr_y]] AS amounts
    FROM (${campaign_day_vs_7d})
)
