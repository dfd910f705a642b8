SELECT cohort_month, day_number::INTEGER AS day_number, count(*) AS total_users,
    count(*) FILTER (first_day = day_number OR (day_number = 0 AND first_day < 0)) AS newly_activated,
    count(*) FILTER (first_day <= day_number) AS activated_users,
    activated_users / total_users AS activated_share
FROM (SELECT *, unnest(range(31)) AS day_number FROM lifecycles WHERE cohort_month IS NOT NULL)
GROUP BY 1, 2
