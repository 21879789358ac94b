WITH {typed_reviews}
SELECT tag, score, avg(length(text) - length(replace(text, ' ', '')) + 1) AS avg_words
FROM tagged WHERE text IS NOT NULL GROUP BY tag, score
