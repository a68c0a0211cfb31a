-- The sums per campaign and day.
SELECT campaign, stat_date, ${measure_sums} FROM (${facts}) GROUP BY ALL
