WITH {typed_reviews},
times AS (SELECT DISTINCT product_id, review_time FROM typed WHERE review_time IS NOT NULL),
gaps AS (
    SELECT product_id, review_time - lag(review_time) OVER (PARTITION BY product_id ORDER BY review_time) AS gap
    FROM times
)
SELECT product_id, count(*) AS gaps, median(gap::DOUBLE) / 86400.0 AS median_gap_days,
       max(gap) / 86400.0 AS max_gap_days
FROM gaps WHERE gap IS NOT NULL GROUP BY product_id
