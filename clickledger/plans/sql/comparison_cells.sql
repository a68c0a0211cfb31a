-- The numbers of a comparison row, each with whether it is shown with cents.
[(clicks_x, false), (cost_x, true), (goals_x, false),
 (cpc_x, true), (cr_x, true), (cpo_x, false), (cps_x, false),
 (clicks_y, false), (cost_y, true), (goals_y, false), (transactions_y, false),
 (floor(revenue_y::DECIMAL(38,2))::DECIMAL(38,2), false),
 (cpc_y, true), (cr_y, true), (cpo_y, false), (cps_y, false), (vps_y, false)]
