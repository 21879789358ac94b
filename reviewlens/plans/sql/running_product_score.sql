WITH {typed_reviews}
SELECT source_file, line_no, product_id,
       count(*) OVER w AS reviews_so_far, avg(score) OVER w AS running_avg
FROM typed WHERE score IS NOT NULL AND review_time IS NOT NULL
WINDOW w AS (PARTITION BY product_id ORDER BY review_time, score RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
