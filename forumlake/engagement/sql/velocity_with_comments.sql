SELECT id AS question_id, total::BIGINT AS points, ((micro_hours + 5000) // 10000)::DOUBLE / 100 AS hours_old,
    ((200000000 * total + micro_hours) // (2 * micro_hours))::DOUBLE / 100 AS engagement_velocity_score
FROM (SELECT *, points + 3 * coalesce(comment_count, 0)::HUGEINT AS total FROM questions)
WHERE total > 0 AND micro_hours > 0
