WITH {typed_reviews}
SELECT category, count(*) AS reviews,
       count(*) FILTER (WHERE n_fields <> 10) AS bad_width,
       count(*) FILTER (WHERE NOT coalesce(strlen(product_id) = 10 AND NOT regexp_matches(product_id, '[a-z]'), false)) AS bad_product_id,
       count(*) FILTER (WHERE price_text = 'unknown') AS unknown_price,
       count(*) FILTER (WHERE price_text = '0.00') AS zero_price,
       count(*) FILTER (WHERE price IS NULL) AS null_price,
       count(*) FILTER (WHERE user_id IS NULL) AS unknown_user,
       count(*) FILTER (WHERE helpfulness = '0/0') AS no_votes,
       count(*) FILTER (WHERE helpful_votes IS NULL) AS bad_helpfulness,
       count(*) FILTER (WHERE helpful_votes > total_votes) AS over_100,
       count(*) FILTER (WHERE score IS NULL) AS null_score,
       count(*) FILTER (WHERE review_time IS NULL) AS null_time,
       count(*) FILTER (WHERE text = '') AS empty_text
FROM typed GROUP BY category
