WITH new_users AS (
    SELECT id AS user_id FROM raw_users WHERE creation_date >= '2011-12-25' AND creation_date < '2012-01-01'
),
touched AS (
    SELECT DISTINCT user_id, question_id FROM new_users JOIN thread_posts ON owner_user_id = user_id
),
shared AS (
    SELECT user_id, id AS question_id, count(*)::INTEGER AS n
    FROM (SELECT DISTINCT user_id, tag FROM touched JOIN post_tags ON id = question_id) JOIN post_tags USING (tag)
    GROUP BY ALL
),
-- By brute force: every new user with every open, scored question.
candidates AS (
    SELECT user_id, id AS question_id, velocity FROM new_users JOIN scored_questions ON closed_date IS NULL
)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY coalesce(n, 0) DESC, velocity DESC, question_id)::INTEGER
        AS list_position,
    question_id, coalesce(n, 0) AS shared_tags, velocity
FROM candidates ANTI JOIN touched USING (user_id, question_id) LEFT JOIN shared USING (user_id, question_id)
QUALIFY list_position <= 5
