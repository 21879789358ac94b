WITH {typed_reviews},
per_user AS (
    SELECT user_id, count(DISTINCT category) AS n_categories, count(*) AS reviews
    FROM typed WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT n_categories, count(*) AS users, sum(reviews)::BIGINT AS reviews FROM per_user GROUP BY n_categories
