WITH totals AS (
    SELECT *, sum(cents) OVER () AS all_cents, count(*) OVER () AS all_questions FROM scored_questions
)
SELECT tag, count(*) AS questions, avg(velocity) AS avg_velocity,
    all_cents / all_questions / 100 AS overall_avg_velocity,
    avg_velocity / nullif(overall_avg_velocity, 0) AS lift,
    sum(cents) * all_questions >= 3 * nullif(all_cents, 0) * count(*) AS high_engagement
FROM totals JOIN post_tags USING (id)
GROUP BY tag, all_cents, all_questions
