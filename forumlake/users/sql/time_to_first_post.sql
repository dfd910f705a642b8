WITH waits AS (
    SELECT CASE WHEN regexp_full_match(reputation, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
            THEN try_cast(reputation AS BIGINT) END AS standing,
        (SELECT min(p.creation_date) FROM raw_posts p WHERE p.owner_user_id = u.id)::DATE - creation_date::DATE AS wait
    FROM raw_users u
)
SELECT CASE WHEN standing IS NULL THEN 'unknown' WHEN standing < 1000 THEN 'low' WHEN standing < 5000 THEN 'mid'
        ELSE 'high' END AS segment,
    count(*) AS total_users, count(wait) AS posters, avg(wait) AS avg_days_to_first_post
FROM waits
GROUP BY ALL
