WITH judged AS (
    SELECT batch_date,
        CASE WHEN copy_number > 1 THEN 'repeated'
            WHEN id IS NULL THEN 'rejected'
            WHEN EXISTS (
                SELECT 1 FROM post_changes o WHERE o.id = c.id AND o.batch_date = c.batch_date
                    AND (o.changed_at, o.change_id) > (c.changed_at, c.change_id)
            ) THEN 'superseded'
            WHEN EXISTS (
                SELECT 1 FROM post_changes o WHERE o.id = c.id AND o.batch_date < c.batch_date
                    AND (o.changed_at, o.change_id) > (c.changed_at, c.change_id)
            ) THEN 'stale'
            WHEN id IN (SELECT id FROM raw_posts)
                OR EXISTS (SELECT 1 FROM post_changes o WHERE o.id = c.id AND o.batch_date < c.batch_date)
                THEN 'updated'
            ELSE 'inserted' END AS outcome
    FROM (SELECT *, row_number() OVER (PARTITION BY change_id) AS copy_number FROM post_changes) c
)
SELECT batch_date, count(*) AS received,
    count(*) FILTER (outcome = 'repeated') AS repeated,
    count(*) FILTER (outcome = 'rejected') AS rejected,
    count(*) FILTER (outcome = 'superseded') AS superseded,
    count(*) FILTER (outcome = 'stale') AS stale,
    count(*) FILTER (outcome = 'updated') AS updated,
    count(*) FILTER (outcome = 'inserted') AS inserted
FROM judged
GROUP BY batch_date
