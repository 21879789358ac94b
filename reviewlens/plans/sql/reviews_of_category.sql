WITH {typed_reviews}
SELECT source_file, line_no, category, product_id, user_id, price, score, review_time, helpfulness, text
FROM typed WHERE category = 'MUSI'
