WITH {typed_reviews}
SELECT product_id, count(*) AS n_points, regr_slope(score, review_time) AS slope
FROM typed WHERE score IS NOT NULL AND review_time IS NOT NULL
GROUP BY product_id HAVING min(review_time) < max(review_time)
