WITH aged AS (
    SELECT DISTINCT v.id, vote_type_id, v.creation_date::DATE - p.creation_date::DATE AS age
    FROM raw_votes v JOIN raw_posts p ON p.id = v.post_id
    WHERE vote_type_id IN (2, 3) AND age IS NOT NULL
)
SELECT
    CASE WHEN age < 1 THEN 0 WHEN age < 2 THEN 1 WHEN age < 7 THEN 2 WHEN age < 30 THEN 7 WHEN age < 90 THEN 30
        WHEN age < 365 THEN 90 ELSE 365 END AS from_day,
    count(*) FILTER (vote_type_id = 2) AS up_votes,
    count(*) FILTER (vote_type_id = 3) AS down_votes,
    sum(count(*)) OVER (ORDER BY min(age)) / (SELECT count(*) FROM aged) AS cumulative_share
FROM aged
GROUP BY from_day
