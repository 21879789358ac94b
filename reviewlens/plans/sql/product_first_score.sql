WITH {typed_reviews}
SELECT product_id, min(review_time) AS first_time, arg_min(score, (review_time, score)) AS first_score,
       count(*) AS n_reviews
FROM typed WHERE score IS NOT NULL AND review_time IS NOT NULL GROUP BY product_id
