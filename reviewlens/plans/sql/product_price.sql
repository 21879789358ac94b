WITH {typed_reviews}
SELECT product_id, min(price) AS price, count(DISTINCT price) AS n_prices, count(*) AS priced_reviews
FROM typed WHERE price IS NOT NULL GROUP BY product_id
