WITH early_rows AS (SELECT * FROM (${raw_rows}) WHERE loaded_at < TIMESTAMP '2021-03-11 09:00:00'),
before AS (
    WITH direct_spend AS (SELECT * EXCLUDE (date_text) FROM early_rows WHERE feed = 'direct'),
         ga_spend AS (SELECT * EXCLUDE (date_text) FROM early_rows WHERE feed = 'ga'),
         crm_outcomes AS (SELECT * EXCLUDE (date_text) FROM early_rows WHERE feed = 'crm')
    SELECT stat_date, count(*) AS rows_before, sum(cost) AS cost_before
    FROM (${unblocked_rows})
    WHERE stat_date >= DATE '2020-03-01' AND stat_date <> DATE '2021-03-11'
    GROUP BY ALL
),
after AS (SELECT stat_date, count(*) AS fact_rows, ${measure_sums} FROM (${facts}) GROUP BY ALL)
SELECT stat_date, coalesce(rows_before, 0) AS rows_before, coalesce(cost_before, 0) AS cost_before,
       coalesce(fact_rows, 0) AS fact_rows, coalesce(clicks, 0) AS clicks, coalesce(cost, 0) AS cost,
       coalesce(goals, 0) AS goals, coalesce(transactions, 0) AS transactions,
       coalesce(revenue, 0) AS revenue
FROM before FULL JOIN after USING (stat_date)
