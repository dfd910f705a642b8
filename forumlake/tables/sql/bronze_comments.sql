SELECT *, year(creation_date)::INTEGER AS creation_year FROM raw_comments
