WITH {typed_reviews}, {category_blocks},
trends AS (
    SELECT product_id, count(*) AS n, min(review_time) AS t0, max(review_time) AS t1,
           arg_min(score, (review_time, score)) AS first_score,
           regr_slope(score, review_time) AS slope
    FROM typed WHERE score IS NOT NULL AND review_time IS NOT NULL
    GROUP BY product_id
)
SELECT p.category_path, t.first_score, count(*) AS products, avg(t.slope) AS avg_slope
FROM trends t JOIN product_paths p USING (product_id)
WHERE t.n >= 10 AND t.t0 < t.t1
GROUP BY p.category_path, t.first_score
