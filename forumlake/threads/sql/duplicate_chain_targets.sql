WITH RECURSIVE pointers AS (
    SELECT post_id, first(related_post_id ORDER BY creation_date DESC NULLS LAST, related_post_id) AS direct_target
    FROM raw_postlinks
    WHERE link_type_id = 3 AND post_id <> related_post_id
    GROUP BY post_id
),
resolved (post_id, final_target, hops) AS (
    SELECT post_id, direct_target, 1 FROM pointers WHERE direct_target NOT IN (SELECT post_id FROM pointers)
    UNION ALL
    SELECT p.post_id, final_target, hops + 1 FROM pointers p JOIN resolved r ON r.post_id = p.direct_target
)
SELECT post_id, direct_target, final_target, hops, hops IS NULL AS ends_in_cycle
FROM pointers LEFT JOIN resolved USING (post_id)
