-- Category blocks and the per-product table (shared by the listing jobs).
cat_lines AS (
    SELECT * FROM (
        SELECT source_file, line_no, any_value(line) AS line
        FROM category_dump_lines GROUP BY source_file, line_no
    ) WHERE line <> ''
),
cat_marked AS (
    SELECT *, starts_with(line, '  ') AS is_path,
           max(CASE WHEN NOT starts_with(line, '  ') THEN line_no END)
               OVER (PARTITION BY source_file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS block
    FROM cat_lines
),
blocks AS (
    SELECT source_file, min(line_no) AS line_no,
           max(CASE WHEN NOT is_path THEN line END) AS product_id,
           coalesce(list(regexp_replace(line, '^\s+|\s+$', '', 'g') ORDER BY line_no) FILTER (WHERE is_path),
                    []::VARCHAR[]) AS categories
    FROM cat_marked GROUP BY source_file, block
),
product_table AS (
    SELECT product_id,
           coalesce(list_sort(list_distinct(flatten(list(categories)))), []::VARCHAR[]) AS categories,
           count(*) AS n_blocks
    FROM blocks WHERE product_id IS NOT NULL GROUP BY product_id
),
product_paths AS (
    SELECT DISTINCT product_id, unnest(categories) AS category_path FROM product_table
)
