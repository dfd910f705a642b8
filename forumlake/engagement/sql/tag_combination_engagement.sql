WITH tagged AS (
    SELECT id, velocity, tag, count(*) OVER (PARTITION BY tag) / (SELECT count(*) FROM scored_questions) AS share
    FROM scored_questions JOIN post_tags USING (id)
),
combinations (tag_set, set_size, velocity, by_chance) AS (
    SELECT concat_ws('|', a.tag, b.tag), 2, a.velocity, a.share * b.share
    FROM tagged a JOIN tagged b ON b.id = a.id AND b.tag > a.tag
    UNION ALL
    SELECT concat_ws('|', a.tag, b.tag, c.tag), 3, a.velocity, a.share * b.share * c.share
    FROM tagged a JOIN tagged b ON b.id = a.id AND b.tag > a.tag JOIN tagged c ON c.id = a.id AND c.tag > b.tag
)
SELECT tag_set, set_size, count(*) AS questions, avg(velocity) AS avg_velocity,
    count(*) / (SELECT count(*) FROM scored_questions) / max(by_chance) AS lift
FROM combinations
GROUP BY tag_set, set_size
HAVING count(*) >= 3
