SELECT n.table_name, 1 AS finished_in_attempt, 1 AS times_written, count(r.table_name) AS row_count
FROM source_names n LEFT JOIN source_rows r ON r.table_name = n.table_name
GROUP BY n.table_name
UNION ALL SELECT 'post_type', 1, 1, 8
UNION ALL SELECT 'post_history_type', 1, 1, 41
UNION ALL SELECT 'fact_posts', 1, 1, count(*) FROM raw_posts
UNION ALL SELECT 'dim_users', 2, 2, count(*) FROM raw_users
UNION ALL SELECT 'activation_rate', 2, 1, count(*) FROM cohorts
UNION ALL SELECT 'engagement_velocity', 2, 1, count(*) FROM scored_questions
