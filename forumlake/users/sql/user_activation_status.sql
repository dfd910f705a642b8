SELECT user_id, signup_date, cohort_month, first_activity_date, first_day::INTEGER AS days_to_activity,
    if(first_day <= 30, 1, 0) AS activated_30d
FROM lifecycles
