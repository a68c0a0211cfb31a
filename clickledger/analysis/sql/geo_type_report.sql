SELECT *, ${ratios}
FROM (
    SELECT geo, campaign_type, campaign_subtype, ${measure_sums} FROM (${build_facts}) GROUP BY ALL
)
