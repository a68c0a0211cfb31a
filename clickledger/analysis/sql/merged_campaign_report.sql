SELECT *, ${ratios}
FROM (
    SELECT canonical_campaign, group_size,
           sum(if(campaign = canonical_campaign, 0, goals))::BIGINT AS recovered_goals,
           ${measure_sums}
    FROM (${facts})
    JOIN (SELECT * EXCLUDE (cost, goals) FROM (${campaign_alias_groups})) USING (campaign)
    GROUP BY canonical_campaign, group_size
)
