WITH {typed_reviews},
counts AS (SELECT tag, product_id, count(*) AS review_count FROM tagged GROUP BY tag, product_id),
ranked AS (SELECT *, rank() OVER (PARTITION BY tag ORDER BY review_count DESC) AS rank_no FROM counts)
SELECT tag, product_id, review_count, rank_no FROM ranked WHERE rank_no <= 20
