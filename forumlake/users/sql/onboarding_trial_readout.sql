WITH assigned AS (
    SELECT is_control, post_type, first_day <= 7 AS activated, first_day <= 30 AND last_day > 30 AS retained
    FROM lifecycles JOIN (
        SELECT * FROM recommendation_exposures
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY shown_at, exposure_id) = 1
    ) USING (user_id)
    WHERE signup_date < '2011-12-01' AND shown_at::DATE - signup_date::DATE BETWEEN 0 AND 7
),
arms AS (
    SELECT metric, is_control, post_type, count(*) AS users,
        count(*) FILTER (if(metric = 'activation', activated, retained)) AS successes
    FROM (VALUES ('activation'), ('retention')) metrics (metric), (
        SELECT * REPLACE (NULL AS post_type) FROM assigned
        UNION ALL SELECT * FROM assigned WHERE NOT is_control AND post_type IS NOT NULL
    )
    GROUP BY ALL
)
SELECT a.*, a.successes / a.users AS rate, rate / (c.successes / c.users) AS rate_ratio,
    rate_ratio / exp(1.96 * sqrt(1 / a.successes - 1 / a.users + (1 / c.successes - 1 / c.users))) AS ratio_low,
    rate_ratio * rate_ratio / ratio_low AS ratio_high,
    100 * a.successes * c.users >= if(a.metric = 'activation', 120, 115) * c.successes * a.users AS target_met
FROM arms a LEFT JOIN arms c
    ON a.metric = c.metric AND c.is_control AND NOT a.is_control AND a.successes > 0 AND c.successes > 0
