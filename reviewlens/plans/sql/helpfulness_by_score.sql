WITH {typed_reviews}
SELECT tag, score, avg(helpfulness_pct) AS avg_helpfulness FROM voted GROUP BY tag, score
