SELECT *,
    CASE WHEN id NOT IN (SELECT id FROM raw_users) THEN 'inserted'
        WHEN change_id IS NOT NULL THEN 'updated' ELSE 'kept' END AS row_state
FROM merged_users
