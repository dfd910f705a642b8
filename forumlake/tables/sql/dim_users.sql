SELECT * REPLACE (decode(about_me) AS about_me) FROM raw_users
