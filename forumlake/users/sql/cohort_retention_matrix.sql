SELECT cohort_month, date_diff('month', cohort_month, activity_at::DATE)::INTEGER AS month_offset,
    count(DISTINCT user_id) AS active_users, total_users AS cohort_size, active_users / total_users AS active_share
FROM lifecycles JOIN activity USING (user_id) JOIN cohorts USING (cohort_month)
WHERE activity_at >= cohort_month
GROUP BY 1, 2, total_users
