WITH runs AS (
    SELECT user_id, count(*) AS days
    FROM (
        SELECT user_id, day - row_number() OVER (PARTITION BY user_id ORDER BY day)::INTEGER AS run
        FROM (SELECT DISTINCT user_id, activity_at::DATE AS day FROM activity)
    )
    GROUP BY user_id, run
)
SELECT u.id AS user_id,
    (SELECT count(*) FROM questions WHERE owner_user_id = u.id) AS questions,
    (SELECT count(*) FROM answers WHERE owner_user_id = u.id) AS answers,
    coalesce((SELECT sum(score) FROM raw_posts WHERE owner_user_id = u.id), 0)::BIGINT AS post_score,
    (SELECT count(DISTINCT c.id) FROM raw_comments c WHERE c.user_id = u.id) AS comment_count,
    (SELECT count(DISTINCT v.id) FROM raw_votes v WHERE v.user_id = u.id) AS vote_count,
    (SELECT count(DISTINCT h.id) FROM raw_posthistory h WHERE h.user_id = u.id AND post_history_type_id BETWEEN 4 AND 9)
        AS edit_count,
    (SELECT count(DISTINCT badge_name) FROM raw_badges b WHERE b.user_id = u.id) AS badge_kinds,
    coalesce((SELECT sum(days) FROM runs r WHERE r.user_id = u.id), 0)::BIGINT AS active_days,
    coalesce((SELECT max(days) FROM runs r WHERE r.user_id = u.id), 0) AS longest_streak,
    (SELECT max(activity_at) FROM activity a WHERE a.user_id = u.id) AS last_activity_at
FROM raw_users u
