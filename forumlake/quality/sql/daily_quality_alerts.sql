WITH runs AS (
    SELECT batch_date AS run_date, count(*) FILTER (id IS NULL) AS null_keys,
        count(*) FILTER (is_user) AS user_rows, count(*) FILTER (NOT is_user) AS post_rows
    FROM (SELECT batch_date, id, true AS is_user FROM user_changes UNION ALL SELECT batch_date, id, false FROM post_changes)
    GROUP BY batch_date
),
run_posts AS (
    SELECT *,
        coalesce(view_count, 0)::HUGEINT + 10 * coalesce(answer_count, 0)::HUGEINT + 5 * coalesce(score, 0)::HUGEINT
            AS points,
        (2000000 * date_diff('second', date_trunc('second', creation_date), run_date + INTERVAL 2 HOUR)::HUGEINT + 3600)
            // 7200 AS age
    FROM runs JOIN (SELECT * FROM raw_posts UNION ALL BY NAME SELECT * FROM post_changes WHERE id IS NOT NULL)
        ON (batch_date <= run_date) IS NOT FALSE
    QUALIFY row_number() OVER (PARTITION BY run_date, id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
),
orphans AS (
    SELECT run_date
    FROM run_posts p
    WHERE owner_user_id IS NOT NULL
        AND NOT EXISTS (SELECT * FROM raw_users u WHERE u.id = p.owner_user_id)
        AND NOT EXISTS (SELECT * FROM user_changes u WHERE u.id = p.owner_user_id AND u.batch_date <= p.run_date)
),
outliers AS (
    SELECT run_date, (200000000 * points + age) // (2 * age) AS cents
    FROM run_posts
    WHERE regexp_full_match(post_type_id, '[[:space:]]*[+]?0*1[[:space:]]*') AND points > 0 AND age > 0
    QUALIFY cents > avg(cents) OVER (PARTITION BY run_date) + 3 * stddev_pop(cents) OVER (PARTITION BY run_date)
),
counted (batch_date, check_name, observed) AS (
    SELECT run_date, 'null_keys', null_keys FROM runs
    UNION ALL SELECT run_date, 'missed_days', coalesce(run_date - lag(run_date) OVER (ORDER BY run_date) - 1, 0) FROM runs
    UNION ALL SELECT run_date, 'orphan_posts', (SELECT count(*) FROM orphans WHERE run_date = r.run_date) FROM runs r
    UNION ALL SELECT run_date, 'velocity_outliers', (SELECT count(*) FROM outliers WHERE run_date = r.run_date) FROM runs r
)
SELECT *, observed > 0 AS alert FROM counted
UNION ALL
SELECT run_date, feed, n,
    n = 0 OR count(*) OVER earlier >= 3 AND pow(count(*) OVER earlier * n - sum(n) OVER earlier, 2)
        > 9 * (count(*) OVER earlier * sum(n * n) OVER earlier - pow(sum(n) OVER earlier, 2))
FROM (SELECT run_date, unnest(['user_rows', 'post_rows']) AS feed, unnest([user_rows, post_rows]) AS n FROM runs)
WINDOW earlier AS (PARTITION BY feed ORDER BY run_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
