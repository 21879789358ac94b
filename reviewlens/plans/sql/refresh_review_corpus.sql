WITH {typed_reviews},
{dump_records},
judged AS (
    SELECT category, trim(fields[7]) AS score_text,
           len(fields) <> 10
           OR NOT coalesce(strlen(fields[1]) = 10 AND NOT regexp_matches(fields[1], '[a-z]'), false)
           OR NOT coalesce(contains(fields[6], '/'), false)
           OR NOT coalesce(contains(fields[7], '.'), false) AS failed
    FROM records
),
every AS (
    SELECT category, 1 AS shard, 0 AS dump, 0 AS failed, score FROM typed
    UNION ALL
    SELECT category, 0, 1, failed::INTEGER,
           CASE WHEN NOT failed AND regexp_full_match(score_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(score_text AS DOUBLE) END
    FROM judged
)
SELECT category, sum(shard)::BIGINT AS shard_reviews, sum(dump)::BIGINT AS dump_records, sum(failed)::BIGINT AS quarantined,
       sum(shard + dump - failed)::BIGINT AS reviews, avg(score) AS avg_score
FROM every GROUP BY category
