SELECT id AS question_id, title, tags, creation_date, ((micro_hours + 5000) // 10000)::DOUBLE / 100 AS hours_old,
    view_count, answer_count, score, velocity AS engagement_velocity_score
FROM scored_questions
