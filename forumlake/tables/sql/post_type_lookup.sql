SELECT t.id::BIGINT AS id, t.post_type, count(p.id) AS posts
FROM (
    VALUES (1, 'Question'), (2, 'Answer'), (3, 'Wiki'), (4, 'TagWikiExcerpt'), (5, 'TagWiki'),
        (6, 'ModeratorNomination'), (7, 'WikiPlaceholder'), (8, 'PrivilegeWiki')
) t (id, post_type)
LEFT JOIN typed_posts p ON p.type_code = t.id
GROUP BY t.id, t.post_type
