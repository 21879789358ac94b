WITH {typed_reviews},
per_category AS (
    SELECT category AS tag, count(*) AS reviews, count(user_id) AS known_user_reviews FROM typed GROUP BY category
    UNION ALL
    SELECT 'ALL', count(*), count(user_id) FROM typed
)
SELECT c.tag, coalesce(p.reviews, 0) AS reviews, coalesce(p.known_user_reviews, 0) AS known_user_reviews
FROM category_catalog c LEFT JOIN per_category p ON p.tag = c.tag
