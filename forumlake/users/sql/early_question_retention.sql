SELECT coalesce(epoch_us(asked_at) - epoch_us(signup_date) BETWEEN 0 AND 86400000000, false) AS asked_early,
    count(*) AS total_users,
    count(*) FILTER (first_day <= 30) AS activated_users,
    count(*) FILTER (first_day <= 30 AND last_day > 30) AS retained_users,
    (20000 * retained_users + activated_users) // nullif(2 * activated_users, 0) / 100 AS retention_rate_pct
FROM (SELECT *, (SELECT min(creation_date) FROM questions WHERE owner_user_id = user_id) AS asked_at FROM lifecycles)
GROUP BY 1
