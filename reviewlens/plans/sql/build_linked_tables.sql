WITH {typed_reviews},
{category_blocks},
titles AS (
    SELECT product_id, title FROM typed WHERE title IS NOT NULL GROUP BY product_id, title
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, title) = 1
),
reviewed AS (SELECT product_id, min(price) AS price, count(*) AS reviews FROM typed GROUP BY product_id)
SELECT product_id, title, price, coalesce(categories, []) AS categories, coalesce(reviews, 0) AS reviews
FROM reviewed FULL JOIN (SELECT product_id, categories FROM product_table) USING (product_id) LEFT JOIN titles USING (product_id)
