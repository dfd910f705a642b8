WITH loaded AS (
    SELECT * FROM source_rows
    WHERE table_name IN ('users', 'badges', 'postlinks') OR (table_name <> 'posthistory' AND year(row_time) = 2008)
    UNION ALL
    SELECT 'posthistory', id, shown_time FROM history
    WHERE creation_date >= epoch_ns(TIMESTAMP '2008-01-01') AND creation_date < epoch_ns(TIMESTAMP '2009-01-01')
)
SELECT n.table_name, count(r.table_name) AS row_count, count(DISTINCT id) AS distinct_ids,
    min(row_time)::DATE AS first_day, max(row_time)::DATE AS last_day
FROM source_names n LEFT JOIN loaded r ON r.table_name = n.table_name
GROUP BY n.table_name
