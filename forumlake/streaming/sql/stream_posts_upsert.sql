SELECT id, post_type_id, creation_date, owner_user_id, score, view_count, answer_count, tags, creation_year, change_id
FROM merged_posts
