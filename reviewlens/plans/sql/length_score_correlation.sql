WITH {typed_reviews},
rows AS (
    SELECT tag, score, (length(text) - length(replace(text, ' ', '')) + 1)::DOUBLE AS wc
    FROM tagged WHERE score IS NOT NULL AND text IS NOT NULL
)
SELECT tag, count(*) AS n,
       CASE WHEN count(*) >= 2 AND min(wc) < max(wc) AND min(score) < max(score)
            THEN corr(wc, score) END AS r
FROM rows GROUP BY tag
