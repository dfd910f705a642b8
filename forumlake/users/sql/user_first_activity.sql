SELECT user_id,
    min(activity_at) FILTER (kind = 'post') AS first_post_at,
    min(activity_at) FILTER (kind = 'comment') AS first_comment_at,
    min(activity_at) FILTER (kind = 'vote') AS first_vote_at,
    min(activity_at) AS first_activity_at,
    first(kind ORDER BY activity_at, list_position(['post', 'comment', 'vote'], kind)) AS activity_type
FROM activity
GROUP BY user_id
