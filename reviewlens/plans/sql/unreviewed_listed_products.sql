WITH {typed_reviews}, {category_blocks}
SELECT product_id, len(categories)::BIGINT AS n_paths FROM product_table
WHERE product_id NOT IN (SELECT product_id FROM typed)
