SELECT id AS question_id, velocity AS engagement_velocity_score,
    (velocity - avg(velocity) OVER ()) / nullif(stddev_pop(velocity) OVER (), 0) AS z_score
FROM scored_questions
QUALIFY z_score > 3
