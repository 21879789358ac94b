WITH {typed_reviews}
SELECT tag, helpfulness_pct, avg(length(text) - length(replace(text, ' ', '')) + 1) AS avg_words
FROM voted WHERE text IS NOT NULL AND helpfulness_pct <= 100
GROUP BY tag, helpfulness_pct
