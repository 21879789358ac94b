WITH {typed_reviews},
per_user AS (
    SELECT tag, user_id, count(*) AS review_count FROM tagged
    WHERE user_id IS NOT NULL GROUP BY tag, user_id
)
SELECT tag, user_id, review_count,
       review_count::DOUBLE / (sum(review_count) OVER (PARTITION BY tag))::DOUBLE * 100 AS percent
FROM per_user
