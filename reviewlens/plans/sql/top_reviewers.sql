WITH {typed_reviews},
counts AS (
    SELECT tag, user_id, count(*) AS review_count FROM tagged
    WHERE user_id IS NOT NULL GROUP BY tag, user_id
),
ranked AS (SELECT *, rank() OVER (PARTITION BY tag ORDER BY review_count DESC) AS rank_no FROM counts)
SELECT tag, user_id, review_count, rank_no FROM ranked WHERE rank_no <= 20
