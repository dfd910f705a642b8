SELECT id AS post_id, tag,
    row_number() OVER (PARTITION BY id ORDER BY list_position(string_split(tags, '|'), tag))::INTEGER AS tag_position,
    count(*) OVER (PARTITION BY id)::INTEGER AS tag_count,
    count(*) OVER (PARTITION BY tag) AS tag_posts
FROM post_tags JOIN raw_posts USING (id)
