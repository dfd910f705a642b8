WITH placed AS (
    SELECT q.id, points, velocity, date_trunc('month', q.creation_date)::DATE AS posted_month,
        coalesce(user_location, 'unknown') AS owner_location
    FROM scored_questions q LEFT JOIN raw_users u ON u.id = q.owner_user_id
)
SELECT tag, posted_month, owner_location, count(*) AS questions, sum(points)::BIGINT AS total_points,
    avg(velocity) AS avg_velocity
FROM placed JOIN post_tags USING (id)
GROUP BY tag, CUBE (posted_month, owner_location)
UNION ALL
SELECT NULL, posted_month, owner_location, count(*), sum(points)::BIGINT, avg(velocity)
FROM placed
GROUP BY CUBE (posted_month, owner_location)
HAVING count(*) > 0
