WITH pointers AS (
    SELECT 'posts.owner_user_id' AS foreign_key, 'users' AS table_name, owner_user_id AS id, creation_date FROM posts
    UNION ALL SELECT 'comments.user_id', 'users', user_id, creation_date FROM raw_comments
    UNION ALL SELECT 'votes.user_id', 'users', user_id, creation_date FROM raw_votes
    UNION ALL SELECT 'posts.parent_id', 'posts', parent, creation_date FROM answers
    UNION ALL SELECT 'comments.post_id', 'posts', post_id, creation_date FROM raw_comments
    UNION ALL SELECT 'votes.post_id', 'posts', post_id, creation_date FROM raw_votes
)
SELECT foreign_key,
    count(*) AS compared_rows,
    count(*) FILTER (creation_date::DATE < row_time::DATE) AS early_rows,
    greatest(max(row_time::DATE - creation_date::DATE), 0)::INTEGER AS most_days_early
FROM pointers JOIN source_rows USING (table_name, id)
WHERE creation_date IS NOT NULL AND row_time IS NOT NULL
GROUP BY foreign_key
