WITH {typed_reviews}
SELECT tag, product_id, min(price) AS price, count(*) AS review_count
FROM tagged WHERE price IS NOT NULL GROUP BY tag, product_id
