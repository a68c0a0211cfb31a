-- The numbers of a report row, each with whether it is shown with cents.
[(clicks, false), (cost, true), (goals, false), (transactions, false),
 (floor(revenue::DECIMAL(38,2))::DECIMAL(38,2), false),
 (cpc, true), (cr, true), (cpo, false), (cps, false), (vps, false)]
