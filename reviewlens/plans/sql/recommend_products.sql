WITH {typed_reviews},
reviewed AS (SELECT user_id, product_id, avg(score) AS mean_score FROM typed WHERE user_id IS NOT NULL GROUP BY ALL),
likes AS (SELECT user_id, product_id FROM reviewed WHERE mean_score >= 4),
fans AS (SELECT product_id, count(*) AS fans FROM likes GROUP BY ALL),
shared AS (
    SELECT a.product_id, b.product_id AS neighbour, count(*) AS users
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.product_id <> b.product_id
    GROUP BY ALL HAVING count(*) >= 2
),
similar_products AS (
    SELECT s.product_id, s.neighbour, s.users / sqrt(f.fans::DOUBLE * g.fans) AS similarity
    FROM shared s JOIN fans f USING (product_id) JOIN fans g ON g.product_id = s.neighbour
),
neighbours AS (
    SELECT * FROM similar_products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY round(similarity, 12) DESC, neighbour) <= 20
),
offers AS (
    SELECT l.user_id, n.neighbour AS product_id, sum(n.similarity) AS strength
    FROM likes l JOIN neighbours n USING (product_id) GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(strength, 12) DESC, product_id) AS rank_no, product_id, strength
FROM offers ANTI JOIN reviewed USING (user_id, product_id)
QUALIFY rank_no <= 10
