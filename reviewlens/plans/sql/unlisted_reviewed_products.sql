WITH {typed_reviews}, {category_blocks}
SELECT product_id, count(*) AS review_count FROM typed
WHERE product_id NOT IN (SELECT product_id FROM blocks WHERE product_id IS NOT NULL)
GROUP BY product_id
