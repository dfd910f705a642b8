SELECT DISTINCT *, year(creation_date)::INTEGER AS creation_year FROM raw_votes
