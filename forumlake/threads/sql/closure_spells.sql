WITH events AS (
    SELECT DISTINCT id, post_id, creation_date, user_id, post_history_type_id AS kind
    FROM raw_posthistory
    WHERE post_history_type_id IN (10, 11) AND post_id IS NOT NULL AND creation_date IS NOT NULL
),
switches AS (
    SELECT *, make_timestamp((creation_date - (creation_date % 1000 + 1000) % 1000) // 1000) AS happened_at
    FROM events
    QUALIFY kind <> lag(kind, 1, 11) OVER (PARTITION BY post_id ORDER BY creation_date, id)
)
SELECT post_id, (count(*) FILTER (kind = 10) OVER in_order)::INTEGER AS spell_number,
    happened_at AS closed_at, lead(happened_at) OVER in_order AS reopened_at, user_id AS closed_by,
    (lead(creation_date) OVER in_order - creation_date) // 1000000000 AS closed_seconds
FROM switches
WINDOW in_order AS (PARTITION BY post_id ORDER BY creation_date, id)
QUALIFY kind = 10
