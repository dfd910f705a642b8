SELECT a.id AS answer_id, q.id AS question_id, q.creation_date AS asked_at, a.creation_date AS answered_at,
    coalesce(a.owner_user_id = q.owner_user_id, false) AS self_answer
FROM answers a JOIN questions q ON a.parent = q.id
WHERE epoch_us(a.creation_date) - epoch_us(q.creation_date) BETWEEN 0 AND 86400000000
