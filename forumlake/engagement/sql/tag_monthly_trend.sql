WITH dated AS (
    SELECT id, date_trunc('month', creation_date)::DATE AS posted_month FROM questions WHERE creation_date IS NOT NULL
),
counts AS (
    SELECT tag, posted_month, count(*) AS n FROM dated JOIN post_tags USING (id) GROUP BY ALL
),
months AS (
    SELECT tag, unnest(generate_series(min(posted_month), max(posted_month), INTERVAL 1 MONTH))::DATE AS posted_month
    FROM counts
    GROUP BY tag
)
SELECT tag, posted_month, coalesce(n, 0) AS questions, coalesce(n / everything, 0) AS month_share,
    (coalesce(n, 0) - lag(n) OVER by_month) / lag(n) OVER by_month AS growth,
    (coalesce(n, 0) + coalesce(lag(n) OVER by_month, 0) + coalesce(lag(n, 2) OVER by_month, 0)) AS questions_3m
FROM months
LEFT JOIN counts USING (tag, posted_month)
LEFT JOIN (SELECT posted_month, count(*) AS everything FROM dated GROUP BY ALL) USING (posted_month)
WINDOW by_month AS (PARTITION BY tag ORDER BY posted_month)
