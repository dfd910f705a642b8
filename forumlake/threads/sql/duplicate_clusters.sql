WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([post_id, related_post_id]) AS a, unnest([related_post_id, post_id]) AS b
    FROM raw_postlinks
    WHERE link_type_id = 3 AND post_id <> related_post_id
),
reachable (origin, post_id) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT origin, b FROM reachable JOIN links ON a = post_id WHERE b > origin
)
SELECT post_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    sum(coalesce(view_count, 0)) OVER (PARTITION BY cluster_id)::BIGINT AS cluster_views
FROM (SELECT post_id, min(origin) AS cluster_id FROM reachable GROUP BY post_id)
LEFT JOIN raw_posts ON id = post_id
