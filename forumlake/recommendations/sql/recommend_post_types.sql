WITH placed AS (
    SELECT post_type, cents, user_location
    FROM scored_posts p LEFT JOIN raw_users u ON u.id = p.owner_user_id
    WHERE post_type IS NOT NULL
),
means AS (
    SELECT user_location AS place, post_type, sum(cents) / count(*) / 100 AS avg_velocity
    FROM placed WHERE user_location <> '' GROUP BY ALL
    UNION ALL
    SELECT NULL, post_type, sum(cents) / count(*) / 100 FROM placed GROUP BY post_type
),
new_users AS (
    SELECT id AS user_id, (SELECT max(place) FROM means WHERE place = user_location) AS place
    FROM raw_users
    WHERE creation_date >= '2011-12-25' AND creation_date < '2012-01-01'
)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY avg_velocity DESC, post_type)::INTEGER AS list_position,
    post_type, avg_velocity, if(m.place IS NULL, 'overall', 'location') AS list_source
FROM new_users n JOIN means m ON m.place IS NOT DISTINCT FROM n.place
QUALIFY list_position <= 3
