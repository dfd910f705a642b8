SELECT * EXCLUDE (type_code, parent, points, micro_hours) FROM typed_posts
