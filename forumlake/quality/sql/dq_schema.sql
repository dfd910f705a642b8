WITH described AS (
    SELECT 'raw_posts' AS table_name, * FROM (DESCRIBE raw_posts)
    UNION ALL SELECT 'raw_users', * FROM (DESCRIBE raw_users)
    UNION ALL SELECT 'raw_comments', * FROM (DESCRIBE raw_comments)
    UNION ALL SELECT 'raw_votes', * FROM (DESCRIBE raw_votes)
    UNION ALL SELECT 'raw_badges', * FROM (DESCRIBE raw_badges)
    UNION ALL SELECT 'raw_postlinks', * FROM (DESCRIBE raw_postlinks)
    UNION ALL SELECT 'raw_posthistory', * FROM (DESCRIBE raw_posthistory)
),
actual AS (
    SELECT table_name, column_name,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'BLOB' THEN 'binary' WHEN 'INTEGER' THEN 'int'
            ELSE lower(column_type) END AS actual_type
    FROM described
)
-- Holds for files that have the declared columns and types.
SELECT table_name, column_name,
    CASE WHEN column_name IN ('about_me', 'revision_guid') THEN 'string'
        WHEN (table_name, column_name) = ('raw_posthistory', 'creation_date') THEN 'string'
        WHEN column_name = 'tag_based' THEN 'bigint'
        WHEN column_name = 'id' AND table_name IN ('raw_postlinks', 'raw_posthistory') THEN 'bigint'
        WHEN actual_type = 'bigint' THEN 'int'
        ELSE actual_type END AS expected_type,
    actual_type,
    CASE WHEN expected_type = actual_type THEN 'ok' WHEN expected_type = 'int' THEN 'widened' ELSE 'mismatch' END
        AS status
FROM actual
