WITH {typed_reviews},
texts AS (SELECT product_id, score, text FROM typed WHERE text IS NOT NULL),
used AS (SELECT product_id, score, unnest(list_distinct(regexp_extract_all(lower(text), '\p{L}+'))) AS word FROM texts),
sizes AS (SELECT product_id, count(*) AS of_product FROM texts GROUP BY product_id HAVING count(*) >= 10),
overall AS (SELECT word, count(*) AS of_word FROM used GROUP BY word),
counts AS (
    SELECT product_id, word, count(*) AS reviews, avg(score) AS avg_score,
           count(*)::DOUBLE / any_value(of_product) - any_value(of_word)::DOUBLE / (SELECT count(*) FROM texts) AS excess
    FROM used JOIN sizes USING (product_id) JOIN overall USING (word) GROUP BY product_id, word
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY round(excess, 12) DESC, word) AS rank_no,
       word, excess, reviews, avg_score
FROM counts WHERE round(excess, 12) > 0
QUALIFY rank_no <= 10
