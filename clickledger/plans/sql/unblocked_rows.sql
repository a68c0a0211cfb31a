-- The stacked rows of campaigns that have a name and are not blocked.
SELECT * FROM (${stacked_rows}) WHERE NOT regexp_matches(campaign, 'rko|stream|рко')
