WITH ${delivered_feeds}
SELECT * FROM (${build_facts})
