WITH {typed_reviews},
scored AS (SELECT tag, product_id, review_time, score FROM tagged WHERE score IS NOT NULL AND review_time IS NOT NULL),
known AS (
    SELECT tag, score,
           avg(score) OVER (PARTITION BY tag, product_id) AS m,
           var_pop(score) OVER (PARTITION BY tag, product_id) AS v,
           count(*) OVER (PARTITION BY tag, product_id) AS n,
           avg(score) OVER (PARTITION BY tag, product_id ORDER BY review_time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS e
    FROM scored
)
SELECT tag, count(*) AS reviews, avg((score - m) * (e - m)) AS observed, avg(-v / (n - 1)) AS expected,
       avg((score - m) * (e - m)) - avg(-v / (n - 1)) AS influence
FROM known WHERE e IS NOT NULL GROUP BY tag
