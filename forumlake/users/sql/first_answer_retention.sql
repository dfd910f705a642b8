WITH openings AS (
    SELECT q.id, q.creation_date, user_id, lifecycles.last_activity_date
    FROM questions q JOIN lifecycles ON user_id = q.owner_user_id
    WHERE q.creation_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY q.creation_date, q.id) = 1
),
waits AS (
    SELECT *, (
        SELECT min(epoch_us(a.creation_date)) FROM answers a
        WHERE a.parent = o.id AND a.creation_date >= o.creation_date AND a.owner_user_id IS DISTINCT FROM o.user_id
    ) - epoch_us(creation_date) AS micros
    FROM openings o
)
SELECT CASE WHEN micros <= 3600000000 THEN 'hour' WHEN micros <= 86400000000 THEN 'day'
        WHEN micros IS NOT NULL THEN 'later' ELSE 'never' END AS wait_band,
    count(*) AS askers,
    count(*) FILTER (last_activity_date::DATE - creation_date::DATE > 30) AS returned_users,
    returned_users / askers AS returned_share
FROM waits
GROUP BY 1
