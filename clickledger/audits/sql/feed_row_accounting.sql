WITH raw AS (${raw_rows})
SELECT feed,
       CASE WHEN feed = 'ga' AND NOT coalesce(contains(source_medium, 'google / cpc'), false)
                 THEN 'unpaid'
            WHEN stat_date || campaign IS NULL THEN 'null_key'
            WHEN feed <> 'crm' AND device || traffic_source || placement || product IS NULL
                 THEN 'null_key'
            WHEN valid_day IS NULL THEN 'bad_date'
            WHEN feed = 'crm' AND (goal_count IS NULL OR transaction_count IS NULL) THEN 'null_count'
            WHEN feed = 'crm' AND valid_day = (SELECT min(valid_day) FROM raw WHERE feed = 'crm')
                 THEN 'earliest_date'
            WHEN regexp_matches(
                     if(feed = 'ga', replace(lower(campaign), '-flayt', ''), lower(campaign)),
                     'rko|stream|рко') THEN 'blocked'
            WHEN valid_day = DATE '2021-03-18' THEN 'today'
            WHEN valid_day < DATE '2020-03-01' THEN 'before_history'
            ELSE 'kept' END AS fate,
       count(*) AS row_count, sum(amount)::DECIMAL(38,6) AS amount
FROM raw
GROUP BY 1, 2
