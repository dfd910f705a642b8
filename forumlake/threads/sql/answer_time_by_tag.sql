WITH waits AS (
    SELECT q.id, min(epoch_us(a.creation_date) - epoch_us(q.creation_date)) // 1000000 AS wait
    FROM questions q LEFT JOIN answers a ON a.parent = q.id AND a.creation_date >= q.creation_date
    WHERE q.creation_date IS NOT NULL
    GROUP BY q.id
)
SELECT tag, count(*) AS questions, count(wait) AS answered, count(*) FILTER (wait <= 3600) AS answered_in_hour,
    list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_wait_seconds,
    list(wait ORDER BY wait NULLS LAST)[(9 * count(wait) + 9) // 10] AS p90_wait_seconds
FROM waits JOIN post_tags USING (id)
GROUP BY tag
