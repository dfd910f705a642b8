WITH daily AS (
    SELECT post_id, v.creation_date::DATE AS vote_date, p.creation_date::DATE AS post_date,
        count(DISTINCT v.id) FILTER (vote_type_id = 2) AS up_votes,
        count(DISTINCT v.id) FILTER (vote_type_id = 3) AS down_votes
    FROM raw_votes v JOIN raw_posts p ON p.id = v.post_id
    WHERE vote_type_id IN (2, 3) AND v.creation_date IS NOT NULL
    GROUP BY ALL
)
SELECT post_id, vote_date, up_votes, down_votes,
    sum(up_votes - down_votes) OVER (PARTITION BY post_id ORDER BY vote_date)::BIGINT AS running_score,
    sum(up_votes - down_votes) OVER (PARTITION BY post_id ORDER BY vote_date RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT
        AS score_7d,
    (vote_date - post_date)::INTEGER AS age_days
FROM daily
