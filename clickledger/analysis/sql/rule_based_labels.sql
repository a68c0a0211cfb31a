WITH costs AS (
    SELECT campaign, product, sum(cost) AS cost
    FROM (${stacked_rows})
    WHERE campaign IS NOT NULL AND stat_date >= DATE '2020-03-01' AND stat_date <> DATE '2021-03-18'
    GROUP BY ALL
),
matched AS (
    SELECT campaign, costs.product, cost,
           min(rule_id) FILTER (rule_kind = 'block') AS block_id,
           min(rule_id) FILTER (rule_kind = 'label' AND rules.product IS NOT NULL) AS label_id
    FROM costs LEFT JOIN campaign_rules rules ON term <> '' AND contains(campaign, lower(term))
    GROUP BY ALL
)
SELECT campaign, matched.product, block_id IS NOT NULL AS blocked,
       coalesce(block_id, label_id) AS rule_id,
       CASE WHEN block_id IS NULL THEN coalesce(rules.product, matched.product) END AS new_product,
       cost
FROM matched LEFT JOIN campaign_rules rules ON rules.rule_id = label_id
