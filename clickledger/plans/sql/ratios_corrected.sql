-- The five ratios under the corrected rules, in integer arithmetic on cents.
((cost * 100)::HUGEINT // nullif(clicks, 0))::DECIMAL(36,0) * 0.01 AS cpc,
coalesce(goals::HUGEINT * 10000 // nullif(clicks, 0), 0)::DECIMAL(36,0) * 0.01 AS cr,
coalesce((cost * 100)::HUGEINT // nullif(goals::HUGEINT * 100, 0), trunc(cost)::HUGEINT)::BIGINT AS cpo,
coalesce(((cost * 100)::HUGEINT // nullif(transactions, 0))::DECIMAL(36,0) * 0.01, cost) AS cps,
coalesce((cost * 100)::HUGEINT * 100000 // nullif((revenue * 100)::HUGEINT, 0), 0)::DECIMAL(36,0) * 0.01 AS vps
