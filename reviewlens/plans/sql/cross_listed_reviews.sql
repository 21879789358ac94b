SELECT line, split_part(line, chr(9), 1) AS product_id, count(DISTINCT source_file) AS n_files,
       list_sort(list(DISTINCT source_file)) AS files
FROM review_tsv GROUP BY line HAVING count(DISTINCT source_file) >= 2
