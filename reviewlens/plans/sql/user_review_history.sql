WITH {typed_reviews}
SELECT user_id, count(*) AS review_count,
       list({'review_time': review_time, 'score': score, 'helpfulness': helpfulness}
            ORDER BY review_time ASC NULLS FIRST, score ASC NULLS FIRST, helpfulness ASC NULLS FIRST) AS history
FROM typed WHERE user_id IS NOT NULL GROUP BY user_id
