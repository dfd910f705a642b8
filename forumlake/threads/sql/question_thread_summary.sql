WITH people AS (
    SELECT question_id, owner_user_id AS user_id FROM thread_posts
    UNION SELECT question_id, user_id FROM thread_posts JOIN raw_comments USING (post_id)
),
thread_comments AS (
    SELECT DISTINCT question_id, id FROM thread_posts JOIN raw_comments USING (post_id)
),
thread_votes AS (
    SELECT DISTINCT question_id, id, vote_type_id FROM thread_posts JOIN raw_votes USING (post_id)
)
SELECT q.id AS question_id,
    (SELECT count(*) FROM answers a WHERE a.parent = q.id) AS answers,
    (SELECT count(*) FROM thread_comments c WHERE c.question_id = q.id) AS comment_count,
    (SELECT count(*) FROM thread_votes v WHERE v.question_id = q.id AND vote_type_id = 2) AS up_votes,
    (SELECT count(*) FROM thread_votes v WHERE v.question_id = q.id AND vote_type_id = 3) AS down_votes,
    (SELECT count(user_id) FROM people p WHERE p.question_id = q.id) AS participants,
    (SELECT first(a.id ORDER BY a.score DESC NULLS LAST, a.id) FROM answers a WHERE a.parent = q.id) AS top_answer_id,
    EXISTS (SELECT 1 FROM answers a WHERE a.parent = q.id AND a.id = q.accepted_answer_id) AS has_accepted_answer
FROM questions q
