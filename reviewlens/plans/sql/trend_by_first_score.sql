WITH {typed_reviews},
products AS (
    SELECT tag, product_id, count(*) AS n, min(review_time) AS t0, max(review_time) AS t1,
           arg_min(score, (review_time, score)) AS first_score,
           regr_slope(score, review_time) AS slope
    FROM tagged WHERE score IS NOT NULL AND review_time IS NOT NULL
    GROUP BY tag, product_id
)
SELECT tag, first_score, avg(slope) AS avg_slope
FROM products WHERE n >= 10 AND t0 < t1 GROUP BY tag, first_score
