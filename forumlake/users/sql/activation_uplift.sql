SELECT cohort_month, rate / 100 AS activation_rate_pct, baseline / 100 AS baseline_pct,
    (rate - baseline) / 100 AS uplift_points, rate / nullif(baseline, 0) AS uplift_ratio,
    5 * rate >= 6 * nullif(baseline, 0) AS target_met
FROM (
    SELECT cohort_month, basis_points_30d AS rate, arg_min(basis_points_30d, cohort_month) OVER () AS baseline
    FROM cohorts
    WHERE cohort_month IS NOT NULL
)
