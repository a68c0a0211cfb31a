-- Every day of the reported history.
SELECT unnest(generate_series(DATE '2020-03-01', DATE '2021-03-17', INTERVAL 1 DAY))::DATE AS report_day
