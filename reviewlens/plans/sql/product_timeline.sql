WITH {typed_reviews}
SELECT source_file, line_no, product_id, review_time, score,
       rank() OVER (PARTITION BY product_id ORDER BY review_time, score) AS timeline_pos,
       count(*) OVER (PARTITION BY product_id) AS n_reviews
FROM typed WHERE score IS NOT NULL AND review_time IS NOT NULL
