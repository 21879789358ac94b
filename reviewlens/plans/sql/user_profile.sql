WITH {typed_reviews}
SELECT user_id, count(*) AS review_count, avg(score) AS avg_score,
       min(review_time) AS first_time, max(review_time) AS last_time,
       count(DISTINCT product_id) AS products, count(DISTINCT category) AS categories,
       avg(CASE WHEN helpful_votes IS NOT NULL AND total_votes > 0
                THEN (helpful_votes::DOUBLE / total_votes::DOUBLE) * 100 END) AS avg_helpfulness
FROM typed WHERE user_id IS NOT NULL GROUP BY user_id
