WITH {category_blocks},
checked AS (
    SELECT *, list_filter([product_id] || categories, lambda x: x IS NOT NULL) AS vals FROM blocks
)
SELECT 'present' AS rule, source_file, line_no, product_id FROM checked WHERE len(categories) = 0
UNION ALL
SELECT 'product_id', source_file, line_no, product_id FROM checked
WHERE NOT coalesce(strlen(product_id) = 10 AND NOT regexp_matches(product_id, '[a-z]'), false)
UNION ALL
SELECT 'not_id', source_file, line_no, product_id FROM checked
WHERE len(list_filter(categories, lambda x: strlen(x) = 10 AND NOT regexp_matches(x, '[a-z]'))) > 0
UNION ALL
SELECT 'unique', source_file, line_no, product_id FROM checked WHERE len(vals) <> len(list_distinct(vals))
