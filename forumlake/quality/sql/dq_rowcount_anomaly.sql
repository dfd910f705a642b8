WITH daily AS (
    SELECT 'raw_' || table_name AS table_name, row_time::DATE AS row_date, count(*) AS row_count
    FROM source_rows
    WHERE table_name IN ('posts', 'users', 'comments', 'votes') AND row_time IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, count(*) OVER week AS n, sum(row_count) OVER week AS total,
        sum(row_count * row_count) OVER week AS squares, stddev_pop(row_count) OVER week AS deviation,
        max(row_date) OVER week AS previous_date
    FROM daily
    WINDOW week AS (PARTITION BY table_name ORDER BY row_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT table_name, row_date, row_count,
    CASE WHEN n >= 3 THEN total / n END AS history_mean,
    CASE WHEN n >= 3 THEN deviation END AS history_stddev,
    n >= 3 AND (n * row_count - total) * (n * row_count - total) > 9 * (n * squares - total * total) AS is_anomaly,
    (row_date - previous_date - 1)::INTEGER AS empty_days_before
FROM compared
