-- Typed reviews: one row per distinct (source_file, line_no), fields typed,
-- category from the catalog glob that matches the shard name.
raw_lines AS (
    SELECT source_file, line_no, any_value(file_modified) AS file_modified, any_value(line) AS line
    FROM review_tsv GROUP BY source_file, line_no
),
file_category AS (
    SELECT f.source_file, min(c.tag) AS category
    FROM (SELECT DISTINCT source_file FROM review_tsv) f
    LEFT JOIN category_catalog c ON c.tag <> 'ALL' AND f.source_file GLOB c.file_glob
    GROUP BY f.source_file
),
split_lines AS (
    SELECT r.source_file, r.line_no, r.file_modified, fc.category,
           string_split(r.line, chr(9)) AS f
    FROM raw_lines r LEFT JOIN file_category fc USING (source_file)
),
vote_parts AS (
    SELECT *, string_split(f[6], '/') AS hp FROM split_lines
),
typed AS (
    SELECT source_file, line_no, category, file_modified,
           len(f) AS n_fields,
           f[1] AS product_id,
           f[2] AS title,
           CASE WHEN regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') AND f[3] <> '0.00'
                THEN TRY_CAST(f[3] AS DECIMAL(12, 2)) END AS price,
           f[3] AS price_text,
           CASE WHEN f[4] <> 'unknown' THEN f[4] END AS user_id,
           f[5] AS profile_name,
           f[6] AS helpfulness,
           CASE WHEN regexp_full_match(hp[1], '[0-9]+') AND regexp_full_match(hp[2], '[0-9]+')
                THEN TRY_CAST(hp[1] AS BIGINT) END AS helpful_votes,
           CASE WHEN regexp_full_match(hp[1], '[0-9]+') AND regexp_full_match(hp[2], '[0-9]+')
                THEN TRY_CAST(hp[2] AS BIGINT) END AS total_votes,
           CASE WHEN regexp_full_match(trim(f[7]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(trim(f[7]) AS DOUBLE))
                THEN TRY_CAST(trim(f[7]) AS DOUBLE) END AS score,
           CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS review_time,
           f[9] AS summary,
           f[10] AS text
    FROM vote_parts
),
tagged AS (
    SELECT *, 'ALL' AS tag FROM typed
    UNION ALL
    SELECT *, 'MUSI' AS tag FROM typed WHERE category = 'MUSI'
),
voted AS (
    SELECT *, (helpful_votes::DOUBLE / total_votes::DOUBLE) * 100 AS helpfulness_pct
    FROM tagged WHERE helpful_votes IS NOT NULL AND total_votes > 0
)
