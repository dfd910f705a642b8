SELECT cohort_month, total_users, activated_30d AS activated_users, basis_points_30d / 100 AS activation_rate_pct
FROM cohorts
