SELECT post_id,
    first(revision_text ORDER BY creation_date DESC, id DESC) FILTER (kind IN (1, 4, 7)) AS title,
    first(revision_text ORDER BY creation_date DESC, id DESC) FILTER (kind IN (2, 5, 8)) AS body,
    first(revision_text ORDER BY creation_date DESC, id DESC) FILTER (kind IN (3, 6, 9)) AS tags,
    count(DISTINCT id) FILTER (kind BETWEEN 4 AND 9) AS edits,
    coalesce(first(kind ORDER BY creation_date DESC, id DESC) FILTER (kind IN (10, 11)) = 10, false) AS is_closed
FROM (SELECT *, post_history_type_id AS kind FROM raw_posthistory)
WHERE post_id IS NOT NULL AND creation_date < epoch_ns(TIMESTAMP '2011-01-01')
GROUP BY post_id
HAVING bool_or(kind BETWEEN 1 AND 9)
