WITH {typed_reviews},
scored AS (
    SELECT product_id, review_time AS t, score FROM typed
    WHERE score IS NOT NULL AND review_time >= 0 AND review_time < 253402300800
),
eligible AS (
    SELECT product_id, count(*) AS n, var_pop(score) * count(*) AS s FROM scored
    GROUP BY product_id HAVING count(*) >= 10 AND min(score) < max(score)
),
splits AS (
    SELECT a.product_id, a.t, any_value(e.s) AS s,
           count(*) FILTER (b.t < a.t) AS reviews_before, avg(b.score) FILTER (b.t < a.t) AS avg_before,
           count(*) FILTER (b.t >= a.t) AS reviews_after, avg(b.score) FILTER (b.t >= a.t) AS avg_after,
           coalesce(var_pop(b.score) FILTER (b.t < a.t), 0) * count(*) FILTER (b.t < a.t)
           + coalesce(var_pop(b.score) FILTER (b.t >= a.t), 0) * count(*) FILTER (b.t >= a.t) AS w
    FROM (SELECT DISTINCT product_id, t FROM scored) a
    JOIN eligible e USING (product_id) JOIN scored b USING (product_id)
    GROUP BY a.product_id, a.t
)
SELECT product_id, t AS shift_time, reviews_before, avg_before, reviews_after, avg_after, 1 - w / s AS strength
FROM splits WHERE reviews_before > 0
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY round(1 - w / s, 12) DESC, t) = 1
