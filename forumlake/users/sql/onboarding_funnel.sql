WITH openings AS (
    SELECT user_id, cohort_month, q.id, q.creation_date AS asked_at
    FROM lifecycles LEFT JOIN questions q ON q.owner_user_id = user_id AND q.creation_date >= signup_date
    WHERE signup_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY q.creation_date, q.id) = 1
),
replied AS (
    SELECT *, (
        SELECT min(a.creation_date) FROM answers a
        WHERE a.parent = o.id AND a.creation_date >= asked_at AND a.owner_user_id IS DISTINCT FROM user_id
    ) AS replied_at
    FROM openings o
),
helped AS (
    SELECT *, EXISTS (
        SELECT 1 FROM answers a JOIN questions q ON a.parent = q.id
        WHERE a.owner_user_id = user_id AND a.creation_date > replied_at
            AND q.creation_date IS NOT NULL AND q.owner_user_id IS DISTINCT FROM user_id
    ) AS has_helped
    FROM replied
)
SELECT cohort_month, count(*) AS signed_up, count(asked_at) AS asked, count(replied_at) AS got_answer,
    count(*) FILTER (has_helped) AS gave_back
FROM helped
GROUP BY cohort_month
