WITH ${delivered_feeds}
SELECT * FROM (${daily_refresh})
