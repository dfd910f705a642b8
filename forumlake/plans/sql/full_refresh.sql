SELECT n.table_name, 'bronze' AS layer, count(r.table_name) AS row_count, NULL::DOUBLE AS control_total
FROM source_names n LEFT JOIN source_rows r ON r.table_name = n.table_name
GROUP BY n.table_name
UNION ALL SELECT 'post_type', 'bronze', 8, NULL
UNION ALL SELECT 'post_history_type', 'bronze', 41, NULL
UNION ALL SELECT 'fact_posts', 'silver', count(*), NULL FROM raw_posts
UNION ALL SELECT 'dim_users', 'silver', count(*), NULL FROM raw_users
UNION ALL SELECT 'activation_rate', 'gold', count(*), sum(activated_30d) FROM cohorts
UNION ALL SELECT 'engagement_velocity', 'gold', count(*), sum(cents) / 100 FROM scored_questions
UNION ALL SELECT 'cohort_chart_data', 'chart', count(*), sum(total_users) FROM cohorts WHERE year(cohort_month) = 2008
UNION ALL SELECT 'tag_bubble_data', 'chart', count(*), sum(marker_size) FROM bubbles
