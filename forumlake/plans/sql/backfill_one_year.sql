SELECT year(creation_date)::INTEGER AS creation_year, if(year(creation_date) = 2009, 2, 1) AS load_run,
    count(*) AS row_count, count(DISTINCT id) AS distinct_ids, count(DISTINCT post_id) AS distinct_posts
FROM raw_votes
GROUP BY ALL
