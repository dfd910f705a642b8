WITH revisions AS (
    SELECT post_id, string_split(revision_text, '|') AS newer,
        lag(string_split(revision_text, '|')) OVER (PARTITION BY post_id ORDER BY creation_date, id) AS older
    FROM (SELECT DISTINCT * FROM raw_posthistory)
    WHERE post_history_type_id IN (3, 6, 9)
        AND post_id IS NOT NULL AND creation_date IS NOT NULL AND revision_text IS NOT NULL
)
SELECT tag, count(*) FILTER (list_contains(newer, tag)) AS times_added,
    count(*) FILTER (list_contains(older, tag)) AS times_removed,
    times_added - times_removed AS net_change, count(DISTINCT post_id) AS posts_affected
FROM (SELECT *, unnest(list_distinct(newer || older)) AS tag FROM revisions WHERE older IS NOT NULL)
WHERE tag <> '' AND list_contains(newer, tag) <> list_contains(older, tag)
GROUP BY tag
