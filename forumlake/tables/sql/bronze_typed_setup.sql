SELECT table_name, CASE WHEN table_name <> 'posthistory' THEN year(row_time)::INTEGER END AS partition_year,
    count(*) AS row_count, count(DISTINCT id) AS distinct_ids
FROM source_rows
GROUP BY ALL
