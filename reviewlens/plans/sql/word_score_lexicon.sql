WITH {typed_reviews},
used AS (
    SELECT tag, score, unnest(list_distinct(regexp_extract_all(lower(text), '\p{L}+'))) AS word
    FROM tagged WHERE score IS NOT NULL AND text IS NOT NULL
)
SELECT tag, word, count(*) AS reviews, avg(score) AS avg_score FROM used GROUP BY tag, word
