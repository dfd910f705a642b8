SELECT * EXCLUDE (change_id, batch_date, changed_at) REPLACE (decode(about_me) AS about_me),
    count(change_id) OVER in_order AS version,
    change_id,
    changed_at AS valid_from,
    lead(changed_at) OVER in_order AS valid_to
FROM (SELECT * FROM raw_users UNION ALL BY NAME SELECT DISTINCT * FROM user_changes WHERE id IS NOT NULL)
WINDOW in_order AS (PARTITION BY id ORDER BY changed_at NULLS FIRST, change_id)
