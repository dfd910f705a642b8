WITH recounts (post_id, counter_name, stored_value, counted_value) AS (
    SELECT id, 'score', score::BIGINT, (
        SELECT count(DISTINCT v.id) FILTER (vote_type_id = 2) - count(DISTINCT v.id) FILTER (vote_type_id = 3)
        FROM raw_votes v WHERE v.post_id = p.id
    ) FROM raw_posts p
    UNION ALL
    SELECT id, 'comment_count', comment_count, (SELECT count(DISTINCT c.id) FROM raw_comments c WHERE c.post_id = p.id)
    FROM raw_posts p
    UNION ALL
    SELECT id, 'answer_count', answer_count, (SELECT count(*) FROM answers a WHERE a.parent = q.id) FROM questions q
)
SELECT *, coalesce(stored_value, 0) - counted_value AS difference FROM recounts WHERE difference <> 0
