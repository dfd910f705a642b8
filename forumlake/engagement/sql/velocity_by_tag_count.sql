WITH bands AS (
    SELECT CASE WHEN n >= 6 THEN '6+' WHEN n >= 3 THEN '3-5' ELSE n::VARCHAR END AS tag_band,
        count(*) AS questions, avg(velocity) AS avg_velocity
    FROM (SELECT velocity, (SELECT count(*) FROM post_tags t WHERE t.id = q.id) AS n FROM scored_questions q)
    GROUP BY ALL
)
SELECT *, avg_velocity / (SELECT nullif(avg_velocity, 0) FROM bands WHERE tag_band = '1') AS ratio_to_single_tag
FROM bands
