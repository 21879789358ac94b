WITH {typed_reviews},
every_tag AS (
    SELECT category AS tag, score FROM typed WHERE category IS NOT NULL
    UNION ALL
    SELECT 'ALL', score FROM typed
),
counts AS (SELECT tag, score, count(*) AS frequency FROM every_tag GROUP BY tag, score)
SELECT tag, score, frequency,
       frequency::DOUBLE / (sum(frequency) OVER (PARTITION BY tag))::DOUBLE * 100 AS percent
FROM counts
