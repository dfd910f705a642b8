SELECT * FROM bubbles ORDER BY avg_answercount DESC NULLS LAST, tag
