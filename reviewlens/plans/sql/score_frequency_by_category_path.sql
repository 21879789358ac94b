WITH {typed_reviews}, {category_blocks},
rows AS (SELECT p.category_path, t.score FROM typed t JOIN product_paths p USING (product_id)),
counts AS (SELECT category_path, score, count(*) AS frequency FROM rows GROUP BY ALL)
SELECT category_path, score, frequency,
       frequency::DOUBLE / (sum(frequency) OVER (PARTITION BY category_path))::DOUBLE * 100 AS percent
FROM counts
