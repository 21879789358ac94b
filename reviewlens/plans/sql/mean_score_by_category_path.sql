WITH {typed_reviews}, {category_blocks}
SELECT p.category_path, count(*) AS reviews, count(DISTINCT t.product_id) AS products, avg(t.score) AS avg_score
FROM typed t JOIN product_paths p USING (product_id) GROUP BY p.category_path
