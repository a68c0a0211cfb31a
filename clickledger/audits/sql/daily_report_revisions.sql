WITH raw AS (
    SELECT * EXCLUDE (date_text), loaded_at < valid_day + INTERVAL 33 HOUR AS on_time
    FROM (${raw_rows})
),
first_reported AS (
    WITH direct_spend AS (SELECT * FROM raw WHERE feed = 'direct' AND on_time),
         ga_spend AS (SELECT * FROM raw WHERE feed = 'ga' AND on_time),
         crm_outcomes AS (
             SELECT * FROM raw WHERE feed = 'crm' QUALIFY on_time OR valid_day = min(valid_day) OVER ()
         )
    SELECT stat_date, ${measure_sums} FROM (${facts}) GROUP BY ALL
),
final AS (SELECT stat_date, ${measure_sums} FROM (${facts}) GROUP BY ALL)
SELECT stat_date,
       coalesce(f.clicks, 0) AS first_clicks, coalesce(f.cost, 0) AS first_cost,
       coalesce(f.goals, 0) AS first_goals, coalesce(f.revenue, 0) AS first_revenue,
       final.clicks, final.cost, final.goals, final.revenue,
       (first_clicks, first_cost, first_goals, first_revenue)
           <> (final.clicks, final.cost, final.goals, final.revenue) AS revised
FROM final LEFT JOIN first_reported f USING (stat_date)
WHERE stat_date <= DATE '2021-03-17'
