WITH {typed_reviews},
base AS (
    SELECT product_id, count(*) AS review_count, avg(score) AS avg_score,
           min(review_time) AS first_time, max(review_time) AS last_time,
           min(price) AS price, count(DISTINCT user_id) AS known_users
    FROM typed GROUP BY product_id
),
timed AS (
    SELECT product_id, arg_min(score, (review_time, score)) AS first_score,
           CASE WHEN min(review_time) < max(review_time) THEN regr_slope(score, review_time) END AS slope
    FROM typed WHERE score IS NOT NULL AND review_time IS NOT NULL GROUP BY product_id
)
SELECT b.product_id, review_count, avg_score, first_time, last_time, t.first_score, price, known_users, t.slope
FROM base b LEFT JOIN timed t USING (product_id)
