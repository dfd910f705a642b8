SELECT badge_name, count(DISTINCT user_id) AS early_holders,
    count(DISTINCT user_id) FILTER (last_day > 30) AS stayed_users,
    stayed_users / early_holders AS stayed_share,
    stayed_share / (
        SELECT nullif(count(*) FILTER (last_day > 30), 0) / count(*) FROM lifecycles WHERE signup_date IS NOT NULL
    ) AS lift
FROM raw_badges JOIN lifecycles USING (user_id)
WHERE badge_name IS NOT NULL AND award_date::DATE - signup_date::DATE BETWEEN 0 AND 7
GROUP BY badge_name
