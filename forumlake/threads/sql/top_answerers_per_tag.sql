WITH totals AS (
    SELECT tag, u.id AS user_id, u.display_name, count(*) AS answers, sum(coalesce(a.score, 0))::BIGINT AS total_score,
        count(*) FILTER (a.id = q.accepted_answer_id) AS accepted_answers
    FROM answers a
    JOIN questions q ON q.id = a.parent
    JOIN post_tags t ON t.id = q.id
    JOIN raw_users u ON u.id = a.owner_user_id
    GROUP BY ALL
)
SELECT tag,
    row_number() OVER (PARTITION BY tag ORDER BY total_score DESC, answers DESC, user_id)::INTEGER AS list_position,
    * EXCLUDE (tag)
FROM totals
QUALIFY list_position <= 5
