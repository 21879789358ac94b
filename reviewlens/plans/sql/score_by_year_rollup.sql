WITH {typed_reviews},
dated AS (
    SELECT category, score, year(DATE '1970-01-01' + (review_time // 86400)::INTEGER) AS review_year
    FROM typed WHERE review_time >= 0 AND review_time < 253402300800
)
SELECT 'category_year' AS grouping_level, category, review_year::INTEGER AS review_year,
       count(*) AS reviews, avg(score) AS avg_score
FROM dated GROUP BY category, review_year
UNION ALL
SELECT 'category', category, NULL, count(*), avg(score) FROM dated GROUP BY category
UNION ALL
SELECT 'total', NULL, NULL, count(*), avg(score) FROM dated
