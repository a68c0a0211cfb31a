-- Common table expressions that put the accepted lines in place of the three feed tables.
accepted AS MATERIALIZED (
    SELECT * REPLACE (written_date AS stat_date) FROM (${delivered_lines}) WHERE verdict = 'accepted'
),
direct_spend AS (
    SELECT *, first_count AS impression_count, second_count AS click_count, amount AS cost_amount
    FROM accepted WHERE feed = 'direct'
),
ga_spend AS (
    SELECT *, first_count AS impression_count, second_count AS click_count, amount AS net_cost
    FROM accepted WHERE feed = 'ga'
),
crm_outcomes AS (
    SELECT *, first_count AS goal_count, second_count AS transaction_count, amount AS revenue_amount
    FROM accepted WHERE feed = 'crm'
)
