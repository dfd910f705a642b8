WITH described AS (
    SELECT table_name, column_name, data_type IN ('VARCHAR', 'BLOB') AS can_be_empty
    FROM information_schema.columns
    WHERE table_name IN (SELECT 'raw_' || table_name FROM source_names)
),
row_objects AS (
    SELECT 'raw_posts' AS table_name, to_json(t) AS fields FROM raw_posts t
    UNION ALL SELECT 'raw_users', to_json(t) FROM raw_users t
    UNION ALL SELECT 'raw_comments', to_json(t) FROM raw_comments t
    UNION ALL SELECT 'raw_votes', to_json(t) FROM raw_votes t
    UNION ALL SELECT 'raw_badges', to_json(t) FROM raw_badges t
    UNION ALL SELECT 'raw_postlinks', to_json(t) FROM raw_postlinks t
    UNION ALL SELECT 'raw_posthistory', to_json(t) FROM raw_posthistory t
)
SELECT table_name, column_name,
    count(fields) AS row_count,
    count(fields) - count(fields ->> column_name) AS null_rows,
    CASE WHEN can_be_empty THEN count(*) FILTER ((fields ->> column_name) = '') END AS empty_rows
FROM described LEFT JOIN row_objects USING (table_name)
GROUP BY table_name, column_name, can_be_empty
