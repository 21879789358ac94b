WITH {typed_reviews}
SELECT tag, product_id, avg(helpfulness_pct) AS avg_helpfulness FROM voted GROUP BY tag, product_id
