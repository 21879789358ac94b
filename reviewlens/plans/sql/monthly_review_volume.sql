WITH {typed_reviews}
SELECT category,
       date_trunc('month', DATE '1970-01-01' + (review_time // 86400)::INTEGER)::DATE AS review_month,
       count(*) AS reviews, avg(score) AS avg_score, count(DISTINCT user_id) AS known_users
FROM typed WHERE review_time >= 0 AND review_time < 253402300800
GROUP BY ALL
