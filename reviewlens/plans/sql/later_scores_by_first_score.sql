WITH {typed_reviews},
products AS (
    SELECT tag, product_id, count(*) AS n, sum(score) AS s,
           arg_min(score, (review_time, score)) AS first_score
    FROM tagged WHERE score IS NOT NULL AND review_time IS NOT NULL
    GROUP BY tag, product_id
)
SELECT tag, first_score, count(*) AS products, avg((s - first_score) / (n - 1)) AS avg_later_score
FROM products WHERE n >= 10 GROUP BY tag, first_score
