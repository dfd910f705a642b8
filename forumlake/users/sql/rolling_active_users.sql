WITH active_days AS (
    SELECT DISTINCT user_id, activity_at::DATE AS day, min(activity_at::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM activity
),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS activity_date FROM active_days
)
SELECT activity_date,
    count(DISTINCT user_id) FILTER (day = activity_date) AS active_1d,
    count(DISTINCT user_id) FILTER (day >= activity_date - 6) AS active_7d,
    count(DISTINCT user_id) AS active_30d,
    count(DISTINCT user_id) FILTER (first_day = activity_date) AS first_time_users,
    active_1d / nullif(active_30d, 0) AS stickiness
FROM calendar LEFT JOIN active_days ON day BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
