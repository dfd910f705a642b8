SELECT cohort_month, total_users, basis_points_30d / 100 AS activation_rate_pct
FROM cohorts
WHERE year(cohort_month) = 2008
ORDER BY cohort_month
