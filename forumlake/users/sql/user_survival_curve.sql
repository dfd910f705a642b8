WITH lives AS (
    SELECT year(u.creation_date)::INTEGER AS signup_year,
        (greatest(max(activity_at)::DATE - u.creation_date::DATE, 0) // 7)::INTEGER AS last_week,
        DATE '2012-01-01' - max(activity_at)::DATE > 90 AS has_lapsed
    FROM raw_users u JOIN activity ON user_id = u.id
    WHERE u.creation_date IS NOT NULL AND activity_at < '2012-01-01'
    GROUP BY u.id, u.creation_date
),
weeks AS (
    SELECT signup_year, week,
        count(*) FILTER (last_week = week AND has_lapsed) AS lapsed,
        count(*) FILTER (last_week = week AND NOT has_lapsed) AS censored,
        count(*) FILTER (last_week >= week) AS at_risk
    FROM (SELECT DISTINCT signup_year, last_week AS week FROM lives) JOIN lives USING (signup_year)
    GROUP BY signup_year, week
)
SELECT *, product(1 - lapsed / at_risk) OVER (PARTITION BY signup_year ORDER BY week) AS surviving_share FROM weeks
