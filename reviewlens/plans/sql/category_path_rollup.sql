WITH {category_blocks},
names AS (SELECT product_id, string_split(category_path, ', ') AS n FROM product_paths),
prefixes AS (
    SELECT DISTINCT product_id, array_to_string(n[1:k], ', ') AS prefix, k AS level
    FROM names, range(1, len(n) + 1) t(k)
)
SELECT prefix, max(level)::BIGINT AS level, count(*) AS products FROM prefixes GROUP BY prefix
