SELECT *,
    CASE WHEN max_score = min_score THEN 50
        ELSE 10 + 90 * (engagement_velocity_score - min_score) / (max_score - min_score) END AS scaled_score
FROM (
    SELECT id AS question_id, velocity AS engagement_velocity_score,
        min(velocity) OVER () AS min_score, max(velocity) OVER () AS max_score
    FROM scored_questions
)
