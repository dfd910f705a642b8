WITH events AS (
    SELECT id, owner_user_id AS user_id, creation_date, 'post' AS kind FROM raw_posts
    UNION SELECT id, user_id, creation_date, 'comment' FROM raw_comments
),
gaps AS (
    SELECT *,
        epoch_us(creation_date) - lag(epoch_us(creation_date)) OVER (PARTITION BY user_id ORDER BY creation_date) AS gap
    FROM events
    WHERE user_id IS NOT NULL AND creation_date IS NOT NULL
),
numbered AS (
    SELECT *,
        sum(if(gap <= 1800000000, 0, 1)) OVER (PARTITION BY user_id ORDER BY creation_date)::INTEGER AS session_number
    FROM gaps
)
SELECT user_id, session_number, min(creation_date) AS started_at, max(creation_date) AS ended_at,
    count(*) FILTER (kind = 'post') AS post_count, count(*) FILTER (kind = 'comment') AS comment_count
FROM numbered
GROUP BY ALL
