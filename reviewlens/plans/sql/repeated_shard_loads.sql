SELECT source_file, count(*) AS row_count, count(DISTINCT line_no) AS distinct_lines,
       count(*) - count(DISTINCT line_no) AS extra_copies
FROM review_tsv GROUP BY source_file HAVING count(*) > count(DISTINCT line_no)
