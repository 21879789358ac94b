WITH lines AS (
    SELECT source_file, line_no, any_value(line) AS line FROM review_tsv GROUP BY source_file, line_no
),
split AS (SELECT source_file, line_no, string_split(line, chr(9)) AS f FROM lines)
SELECT source_file, line_no, [f[1], f[8], f[7]] AS picked FROM split
