SELECT cohort_month, count(*) AS total_users,
    count(*) FILTER (first_day <= 30) AS activated_users,
    count(*) FILTER (first_day <= 30 AND last_day > 30) AS retained_users,
    (20000 * retained_users + activated_users) // nullif(2 * activated_users, 0) / 100 AS retention_rate_pct
FROM lifecycles
GROUP BY cohort_month
