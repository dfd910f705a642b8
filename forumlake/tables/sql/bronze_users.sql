SELECT * REPLACE (decode(about_me) AS about_me), year(creation_date)::INTEGER AS creation_year FROM raw_users
