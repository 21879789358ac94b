WITH {typed_reviews}
SELECT product_id, count(*) AS review_count, count(score) AS scored_count, avg(score) AS avg_score
FROM typed GROUP BY product_id
