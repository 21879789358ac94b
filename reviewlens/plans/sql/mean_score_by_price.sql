WITH {typed_reviews}
SELECT tag, product_id, min(price) AS price, avg(score) AS avg_score
FROM tagged WHERE price IS NOT NULL AND score IS NOT NULL GROUP BY tag, product_id
