WITH children (child_table, child_column, parent_table, ids) AS (
    SELECT 'raw_posts', 'owner_user_id', 'raw_users', list(owner_user_id) FROM raw_posts
    UNION ALL SELECT 'raw_comments', 'user_id', 'raw_users', list(user_id) FROM raw_comments
    UNION ALL SELECT 'raw_votes', 'user_id', 'raw_users', list(user_id) FROM raw_votes
    UNION ALL SELECT 'raw_badges', 'user_id', 'raw_users', list(user_id) FROM raw_badges
    UNION ALL SELECT 'raw_posthistory', 'user_id', 'raw_users', list(user_id) FROM raw_posthistory
    UNION ALL SELECT 'raw_comments', 'post_id', 'raw_posts', list(post_id) FROM raw_comments
    UNION ALL SELECT 'raw_votes', 'post_id', 'raw_posts', list(post_id) FROM raw_votes
    UNION ALL SELECT 'raw_posthistory', 'post_id', 'raw_posts', list(post_id) FROM raw_posthistory
    UNION ALL SELECT 'raw_postlinks', 'post_id', 'raw_posts', list(post_id) FROM raw_postlinks
    UNION ALL SELECT 'raw_postlinks', 'related_post_id', 'raw_posts', list(related_post_id) FROM raw_postlinks
),
orphans AS (
    SELECT c.*
    FROM (SELECT child_table, child_column, parent_table, unnest(ids) AS id FROM children) c
    ANTI JOIN source_rows p ON 'raw_' || p.table_name = c.parent_table AND p.id = c.id
),
sizes AS (
    SELECT child_table, child_column, parent_table, coalesce(list_count(ids), 0) AS checked_rows,
        coalesce(len(ids) - list_count(ids), 0) AS null_rows
    FROM children
)
SELECT s.*, count(id) AS orphan_rows, count(DISTINCT id) AS orphan_ids
FROM sizes s LEFT JOIN orphans USING (child_table, child_column)
GROUP BY ALL
