SELECT hour(creation_date)::INTEGER AS posted_hour, count(*) AS questions, avg(answer_count) AS avg_answers,
    100 * avg_answers / (SELECT nullif(avg(answer_count), 0) FROM questions WHERE creation_date IS NOT NULL)
        AS pct_of_overall
FROM questions
WHERE creation_date IS NOT NULL
GROUP BY 1
