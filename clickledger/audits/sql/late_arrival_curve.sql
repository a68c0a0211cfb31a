WITH arrivals AS (
    SELECT feed, valid_day, greatest((loaded_at - INTERVAL 9 HOUR)::DATE - valid_day, 0)::INT AS delay,
           count(*) AS row_count, sum(amount) AS amount
    FROM (${raw_rows})
    WHERE valid_day BETWEEN DATE '2020-03-01' AND DATE '2021-03-17'
    GROUP BY ALL
),
cells AS (
    SELECT *, greatest(DATE '2021-03-17' - valid_day, max(delay) OVER (PARTITION BY feed, valid_day)) AS visible
    FROM arrivals
),
steps AS (
    SELECT feed, reports_missed,
           (sum(row_count) FILTER (delay = reports_missed))::BIGINT AS new_rows, sum(row_count) AS rows_by_then,
           sum(amount) FILTER (delay = reports_missed) AS new_amount, sum(amount) AS amount_by_then
    FROM (SELECT DISTINCT feed, delay AS reports_missed FROM cells) JOIN cells USING (feed)
    WHERE reports_missed BETWEEN delay AND visible
    GROUP BY feed, reports_missed
)
SELECT feed, reports_missed, new_rows AS row_count, new_amount::DECIMAL(38,6) AS amount,
       coalesce(product(1 - new_rows / rows_by_then) OVER later, 1) AS row_share,
       coalesce(product(1 - new_amount / nullif(amount_by_then, 0)) OVER later, 1) AS amount_share
FROM steps
WINDOW later AS (PARTITION BY feed ORDER BY reports_missed ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
