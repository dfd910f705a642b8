SELECT n.table_name, count(r.table_name) AS row_count, count(DISTINCT id) AS distinct_ids,
    min(id) AS min_id, max(id) AS max_id,
    CASE n.table_name WHEN 'posts' THEN 'parent_id' WHEN 'users' THEN 'about_me'
        WHEN 'posthistory' THEN 'revision_guid' ELSE '' END AS converted_columns
FROM source_names n LEFT JOIN source_rows r ON r.table_name = n.table_name
GROUP BY n.table_name
