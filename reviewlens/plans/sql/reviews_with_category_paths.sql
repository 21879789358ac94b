WITH {typed_reviews}, {category_blocks}
SELECT t.source_file, t.line_no, t.product_id, t.category, p.category_path, t.score
FROM typed t JOIN product_paths p USING (product_id)
