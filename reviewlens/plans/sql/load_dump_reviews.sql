WITH {dump_records},
parts AS (SELECT *, fields AS f, string_split(fields[6], '/') AS hp FROM records)
SELECT source_file, line_no, category, len(f)::INTEGER AS n_fields, f[1] AS product_id,
       CASE WHEN regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') AND f[3] <> '0.00'
            THEN TRY_CAST(f[3] AS DECIMAL(12, 2)) END AS price,
       CASE WHEN f[4] <> 'unknown' THEN f[4] END AS user_id,
       CASE WHEN regexp_full_match(hp[1], '[0-9]+') AND regexp_full_match(hp[2], '[0-9]+')
            THEN TRY_CAST(hp[1] AS BIGINT) END AS helpful_votes,
       CASE WHEN regexp_full_match(hp[1], '[0-9]+') AND regexp_full_match(hp[2], '[0-9]+')
            THEN TRY_CAST(hp[2] AS BIGINT) END AS total_votes,
       CASE WHEN regexp_full_match(trim(f[7]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(trim(f[7]) AS DOUBLE))
            THEN TRY_CAST(trim(f[7]) AS DOUBLE) END AS score,
       CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS review_time,
       f[9] AS summary, f[10] AS text
FROM parts
