WITH {typed_reviews},
per_product AS (SELECT tag, product_id, count(*) AS review_count FROM tagged GROUP BY tag, product_id)
SELECT tag, review_count, count(*) AS frequency FROM per_product GROUP BY tag, review_count
