WITH active AS (
    SELECT DISTINCT user_id, date_trunc('month', activity_at)::DATE AS activity_month FROM activity
),
states AS (
    SELECT activity_month,
        CASE WHEN now.user_id IS NULL THEN 'churned'
            WHEN before.user_id IS NOT NULL THEN 'retained'
            WHEN activity_month = min(activity_month) OVER (PARTITION BY user_id) THEN 'new'
            ELSE 'resurrected' END AS state
    FROM active now
    FULL JOIN (SELECT user_id, (activity_month + INTERVAL 1 MONTH)::DATE AS activity_month FROM active) before
        USING (user_id, activity_month)
)
SELECT activity_month,
    count(*) FILTER (state <> 'churned') AS active_users,
    count(*) FILTER (state = 'new') AS new_users,
    count(*) FILTER (state = 'retained') AS retained_users,
    count(*) FILTER (state = 'churned') AS churned_users,
    count(*) FILTER (state = 'resurrected') AS resurrected_users,
    (new_users + resurrected_users) / nullif(churned_users, 0) AS quick_ratio
FROM states
WHERE activity_month <= (SELECT max(activity_month) FROM active)
GROUP BY activity_month
