SELECT cohort_month, total_users, activated_7d AS activated_users, basis_points_7d / 100 AS activation_rate_pct
FROM cohorts
