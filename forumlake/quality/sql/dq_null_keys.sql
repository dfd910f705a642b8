WITH versions AS (
    SELECT 'posts' AS table_name, id FROM (SELECT DISTINCT * FROM raw_posts)
    UNION ALL SELECT 'users', id FROM (SELECT DISTINCT * FROM raw_users)
    UNION ALL SELECT 'comments', id FROM (SELECT DISTINCT * FROM raw_comments)
    UNION ALL SELECT 'votes', id FROM (SELECT DISTINCT * FROM raw_votes)
    UNION ALL SELECT 'badges', id FROM (SELECT DISTINCT * FROM raw_badges)
    UNION ALL SELECT 'postlinks', id FROM (SELECT DISTINCT * FROM raw_postlinks)
    UNION ALL SELECT 'posthistory', id FROM (SELECT DISTINCT * FROM raw_posthistory)
),
conflicts AS (
    SELECT table_name, id FROM versions WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
)
SELECT 'raw_' || n.table_name AS table_name,
    count(r.table_name) AS row_count,
    count(r.table_name) - count(id) AS null_ids,
    count(id) - count(DISTINCT id) AS duplicate_ids,
    (SELECT count(*) FROM conflicts c WHERE c.table_name = n.table_name) AS conflicting_ids,
    count(r.table_name) = count(DISTINCT id) AS passed
FROM source_names n LEFT JOIN source_rows r ON r.table_name = n.table_name
GROUP BY n.table_name
