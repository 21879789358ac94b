WITH {typed_reviews}
SELECT tag, count(*) AS n,
       CASE WHEN count(*) >= 2 AND min(helpfulness_pct) < max(helpfulness_pct) AND min(score) < max(score)
            THEN corr(helpfulness_pct, score) END AS r
FROM voted WHERE score IS NOT NULL GROUP BY tag
