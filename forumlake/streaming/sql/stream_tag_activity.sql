SELECT t.tag, c.creation_date::DATE AS activity_date, count(*) AS comment_count,
    sum(coalesce(c.score, 0))::BIGINT AS score_sum
FROM (SELECT DISTINCT * FROM raw_comments WHERE creation_date IS NOT NULL) c
JOIN thread_posts p ON p.post_id = c.post_id
JOIN post_tags t ON t.id = p.question_id
GROUP BY ALL
