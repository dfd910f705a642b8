SELECT tag, count(*) AS questions, avg(score) AS avg_score, avg(answer_count) AS avg_answer_count,
    avg(velocity) AS avg_velocity, rank() OVER (ORDER BY sum(cents) / count(*) DESC)::INTEGER AS velocity_rank
FROM scored_questions JOIN post_tags USING (id)
GROUP BY tag
