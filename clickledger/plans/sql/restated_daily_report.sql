WITH restated AS (${restatement_upsert})
SELECT * FROM (
    WITH direct_spend AS (
        SELECT * RENAME (impressions AS impression_count, clicks AS click_count, cost AS cost_amount)
        FROM restated
    )
    SELECT * FROM (${daily_report})
)
