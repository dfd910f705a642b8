SELECT post_id, creation_date::DATE - earlier::INTEGER AS period_start,
    count(*) FILTER (vote_type_id = 2) AS up_votes, count(*) FILTER (vote_type_id = 3) AS down_votes
FROM (SELECT *, unnest(range(7)) AS earlier FROM (SELECT DISTINCT * FROM raw_votes))
WHERE post_id IS NOT NULL AND creation_date IS NOT NULL
GROUP BY ALL
HAVING up_votes >= 5
