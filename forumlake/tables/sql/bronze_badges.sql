SELECT *, year(award_date)::INTEGER AS creation_year FROM raw_badges
