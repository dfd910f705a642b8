-- Terms that the statements in the sql folders share. Half-up rounding of a / b is written (2a + b) // 2b.
WITH posts AS (
    SELECT * REPLACE (decode(parent_id) AS parent_id) FROM raw_posts
),
typed_posts AS (
    SELECT *,
        CASE WHEN regexp_full_match(post_type_id, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
            THEN try_cast(post_type_id AS BIGINT) END AS type_code,
        CASE WHEN regexp_full_match(parent_id, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
            THEN try_cast(parent_id AS BIGINT) END AS parent,
        CASE type_code
            WHEN 1 THEN 'Question' WHEN 2 THEN 'Answer' WHEN 3 THEN 'Wiki' WHEN 4 THEN 'TagWikiExcerpt'
            WHEN 5 THEN 'TagWiki' WHEN 6 THEN 'ModeratorNomination' WHEN 7 THEN 'WikiPlaceholder'
            WHEN 8 THEN 'PrivilegeWiki' END AS post_type,
        coalesce(view_count, 0)::HUGEINT + 10 * coalesce(answer_count, 0)::HUGEINT + 5 * coalesce(score, 0)::HUGEINT
            AS points,
        (2000000 * date_diff('second', date_trunc('second', creation_date), TIMESTAMP '2012-01-01')::HUGEINT + 3600)
            // 7200 AS micro_hours
    FROM posts
),
questions AS (
    SELECT * FROM typed_posts WHERE type_code = 1
),
answers AS (
    SELECT * FROM typed_posts WHERE type_code = 2
),
thread_posts AS (
    SELECT id AS question_id, id AS post_id, owner_user_id, creation_date FROM questions
    UNION ALL
    SELECT q.id, a.id, a.owner_user_id, a.creation_date FROM answers a JOIN questions q ON a.parent = q.id
),
post_tags AS (
    SELECT DISTINCT id, tag FROM (SELECT id, unnest(string_split(tags, '|')) AS tag FROM raw_posts) WHERE tag <> ''
),
scored_posts AS (
    SELECT *, (200000000 * points + micro_hours) // (2 * micro_hours) AS cents, cents::DOUBLE / 100 AS velocity
    FROM typed_posts
    WHERE points > 0 AND micro_hours > 0
),
scored_questions AS (
    SELECT * FROM scored_posts WHERE type_code = 1
),
history AS (
    SELECT *, make_timestamp(trunc(creation_date::DOUBLE / 1e9)::BIGINT * 1000000) AS shown_time FROM raw_posthistory
),
activity AS (
    SELECT *
    FROM (
        SELECT owner_user_id AS user_id, creation_date AS activity_at, 'post' AS kind FROM raw_posts
        UNION ALL SELECT user_id, creation_date, 'comment' FROM raw_comments
        UNION ALL SELECT user_id, creation_date, 'vote' FROM raw_votes
    )
    WHERE user_id IS NOT NULL AND activity_at IS NOT NULL
),
lifecycles AS (
    SELECT u.id AS user_id, u.creation_date AS signup_date, date_trunc('month', u.creation_date)::DATE AS cohort_month,
        min(activity_at) AS first_activity_date,
        max(activity_at) AS last_activity_date,
        min(activity_at)::DATE - u.creation_date::DATE AS first_day,
        max(activity_at)::DATE - u.creation_date::DATE AS last_day
    FROM raw_users u LEFT JOIN activity a ON a.user_id = u.id
    GROUP BY u.id, u.creation_date
),
cohorts AS (
    SELECT cohort_month,
        count(*) AS total_users,
        count(*) FILTER (first_day <= 7) AS activated_7d,
        count(*) FILTER (first_day <= 30) AS activated_30d,
        (20000 * activated_7d + total_users) // (2 * total_users) AS basis_points_7d,
        (20000 * activated_30d + total_users) // (2 * total_users) AS basis_points_30d
    FROM lifecycles
    GROUP BY cohort_month
),
tag_means AS (
    SELECT tag, avg(answer_count) AS avg_answercount, avg(score) AS avg_score,
        ((2 * sum(cents) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS avg_engagement_velocity_score
    FROM (SELECT answer_count, score, cents, unnest(string_split(tags, '|')) AS tag FROM scored_questions)
    GROUP BY tag
),
bubbles AS (
    SELECT * EXCLUDE (low, high),
        CASE WHEN high = low THEN 50 ELSE 10 + 90 * (avg_engagement_velocity_score - low) / (high - low) END
            AS marker_size
    FROM (
        SELECT *, min(avg_engagement_velocity_score) OVER () AS low, max(avg_engagement_velocity_score) OVER () AS high
        FROM (SELECT * FROM tag_means ORDER BY avg_answercount DESC NULLS LAST, tag LIMIT 20)
    )
),
source_names AS (
    SELECT unnest(['posts', 'users', 'comments', 'votes', 'badges', 'postlinks', 'posthistory']) AS table_name
),
source_rows AS (
    SELECT 'posts' AS table_name, id, creation_date AS row_time FROM raw_posts
    UNION ALL SELECT 'users', id, creation_date FROM raw_users
    UNION ALL SELECT 'comments', id, creation_date FROM raw_comments
    UNION ALL SELECT 'votes', id, creation_date FROM raw_votes
    UNION ALL SELECT 'badges', id, award_date FROM raw_badges
    UNION ALL SELECT 'postlinks', id, creation_date FROM raw_postlinks
    UNION ALL SELECT 'posthistory', id, shown_time FROM history
),
merged_posts AS (
    SELECT * EXCLUDE (batch_date, changed_at, change_id) REPLACE (decode(parent_id) AS parent_id),
        year(creation_date)::INTEGER AS creation_year, change_id
    FROM (SELECT * FROM raw_posts UNION ALL BY NAME SELECT * FROM post_changes WHERE id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
),
merged_users AS (
    SELECT * EXCLUDE (batch_date, changed_at) REPLACE (decode(about_me) AS about_me)
    FROM (SELECT * FROM raw_users UNION ALL BY NAME SELECT * FROM user_changes WHERE id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
