SELECT campaign, term, list_contains(string_split(campaign, '_'), term) AS whole_piece,
       min(stat_date) AS first_date, max(stat_date) AS last_date,
       sum(cost) AS cost, sum(goals)::BIGINT AS goals
FROM (${stacked_rows})
JOIN (VALUES ('rko'), ('stream'), ('рко')) terms (term) ON contains(campaign, term)
GROUP BY campaign, term
