WITH days AS (SELECT * FROM (${campaign_days}) WHERE stat_date <= DATE '2021-03-17'),
last_goals AS (SELECT campaign, max(stat_date) AS last_goal_date FROM days WHERE goals > 0 GROUP BY ALL),
droughts AS (
    SELECT campaign, last_goal_date,
           (sum(clicks) FILTER (stat_date <= last_goal_date))::BIGINT AS clicks_before,
           (sum(goals) FILTER (stat_date <= last_goal_date))::BIGINT AS goals_before,
           (sum(clicks) FILTER (stat_date > last_goal_date))::BIGINT AS clicks_since,
           sum(cost) FILTER (stat_date > last_goal_date) AS cost_since
    FROM days JOIN last_goals USING (campaign)
    GROUP BY campaign, last_goal_date
),
tested AS (
    SELECT *, pow(clicks_before / (clicks_before + greatest(clicks_since, 0)), goals_before) AS chance
    FROM droughts WHERE goals_before BETWEEN 1 AND clicks_before
),
passing AS (
    SELECT chance FROM tested QUALIFY chance <= 0.05 * row_number() OVER (ORDER BY chance) / count(*) OVER ()
)
SELECT * FROM tested WHERE chance <= (SELECT max(chance) FROM passing)
