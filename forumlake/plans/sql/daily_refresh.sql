WITH current_activity AS (
    SELECT user_id, activity_at FROM activity WHERE kind <> 'post'
    UNION ALL SELECT owner_user_id, creation_date FROM merged_posts
),
refreshed AS (
    SELECT date_trunc('month', u.creation_date)::DATE AS cohort_month,
        count(DISTINCT u.id) AS total_users,
        count(DISTINCT u.id) FILTER (activity_at::DATE - u.creation_date::DATE <= 30) AS activated_users
    FROM merged_users u LEFT JOIN current_activity a ON a.user_id = u.id
    GROUP BY ALL
)
SELECT r.*, (20000 * activated_users + r.total_users) // (2 * r.total_users) / 100 AS activation_rate_pct,
    coalesce(c.total_users, 0) AS users_before, coalesce(c.activated_30d, 0) AS activated_before
FROM refreshed r LEFT JOIN cohorts c ON c.cohort_month IS NOT DISTINCT FROM r.cohort_month
