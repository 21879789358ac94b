WITH {typed_reviews},
products AS (
    SELECT tag, product_id, min(price)::DOUBLE AS price, avg(score) AS avg_score
    FROM tagged WHERE price IS NOT NULL AND score IS NOT NULL GROUP BY tag, product_id
)
SELECT tag, count(*) AS products,
       CASE WHEN count(*) >= 2 AND min(price) < max(price) AND min(avg_score) < max(avg_score)
            THEN corr(price, avg_score) END AS r
FROM products GROUP BY tag
