-- The figures of a day's report d and of its period's report p.
d.clicks AS clicks_x, d.cost AS cost_x, d.goals AS goals_x,
d.cpc AS cpc_x, d.cr AS cr_x, d.cpo AS cpo_x, d.cps AS cps_x,
p.clicks AS clicks_y, p.cost AS cost_y, p.goals AS goals_y,
p.transactions AS transactions_y, p.revenue AS revenue_y,
p.cpc AS cpc_y, p.cr AS cr_y, p.cpo AS cpo_y, p.cps AS cps_y, p.vps AS vps_y
