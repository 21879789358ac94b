WITH {category_blocks}
SELECT product_id, categories, n_blocks FROM product_table
