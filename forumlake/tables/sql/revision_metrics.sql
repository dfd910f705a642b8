SELECT t.tag, h.shown_time::DATE AS revision_date, coalesce(u.user_location, 'unknown') AS editor_location,
    count(*) AS revisions, count(DISTINCT h.post_id) AS distinct_posts, count(DISTINCT h.user_id) AS distinct_editors,
    avg(p.score) AS avg_score
FROM (SELECT DISTINCT * FROM history) h
JOIN raw_posts p ON p.id = h.post_id
JOIN post_tags t ON t.id = p.id
LEFT JOIN raw_users u ON u.id = h.user_id
GROUP BY ALL
