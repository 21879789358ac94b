WITH {typed_reviews},
counts AS (SELECT tag, score, count(*) AS frequency FROM tagged GROUP BY tag, score)
SELECT tag, score, frequency,
       frequency::DOUBLE / (sum(frequency) OVER (PARTITION BY tag))::DOUBLE * 100 AS percent
FROM counts
