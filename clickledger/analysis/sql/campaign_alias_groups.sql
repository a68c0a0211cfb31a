-- Compares all names with equal digits in pairs, as lists of code points.
WITH RECURSIVE names AS MATERIALIZED (
    SELECT campaign, sum(cost) AS cost, sum(goals)::BIGINT AS goals,
           regexp_replace(campaign, '[^0-9]', '', 'g') AS digits,
           regexp_extract_all(campaign, '(?s).') AS chars
    FROM (${facts})
    GROUP BY campaign
),
pairs AS (
    SELECT a.campaign AS longer, b.campaign AS shorter, a.chars AS x, b.chars AS y,
           list_position([pair[1] IS DISTINCT FROM pair[2] FOR pair IN list_zip(x, y)], true) AS spot
    FROM names a JOIN names b USING (digits)
    WHERE a.campaign <> b.campaign AND len(a.chars) - len(b.chars) IN (0, 1)
),
links AS MATERIALIZED (
    SELECT unnest([longer, shorter]) AS member, unnest([shorter, longer]) AS neighbour
    FROM pairs
    WHERE x[spot + 1:] = y[spot + 1 - (len(x) - len(y)):]
),
reachable (campaign, member) AS (
    SELECT campaign, campaign FROM names
    UNION
    SELECT campaign, neighbour FROM reachable JOIN links USING (member)
)
SELECT own.campaign, first(member ORDER BY other.cost DESC, member) AS canonical_campaign,
       count(*) AS group_size, own.cost, own.goals
FROM reachable
JOIN names own USING (campaign)
JOIN names other ON other.campaign = member
GROUP BY own.campaign, own.cost, own.goals
