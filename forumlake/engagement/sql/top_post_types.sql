SELECT post_type, count(*) AS posts, avg(velocity) AS avg_velocity,
    row_number() OVER (ORDER BY sum(cents) / count(*) DESC, post_type NULLS LAST)::INTEGER AS type_rank
FROM scored_posts
GROUP BY post_type
