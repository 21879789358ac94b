WITH {typed_reviews}
SELECT source_file, line_no,
       CASE WHEN text IS NOT NULL THEN length(text) - length(replace(text, ' ', '')) + 1 END AS word_count,
       CASE WHEN helpful_votes IS NOT NULL AND total_votes > 0
            THEN (helpful_votes::DOUBLE / total_votes::DOUBLE) * 100 END AS helpfulness_pct,
       coalesce(strlen(product_id) = 10 AND NOT regexp_matches(product_id, '[a-z]'), false) AS id_valid
FROM typed
