WITH {typed_reviews},
totals AS (
    SELECT tag, user_id, CAST(sum(helpful_votes) AS BIGINT) AS helpful_votes, CAST(sum(total_votes) AS BIGINT) AS total_votes
    FROM tagged WHERE user_id IS NOT NULL AND helpful_votes IS NOT NULL AND total_votes > 0
    GROUP BY tag, user_id HAVING sum(total_votes) >= 10
)
SELECT *, rank() OVER (PARTITION BY tag ORDER BY helpful_votes DESC) AS rank_no FROM totals
