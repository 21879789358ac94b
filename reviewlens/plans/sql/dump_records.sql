-- Review records assembled from the raw dumps (shared by the dump jobs).
dump_lines AS (
    SELECT source_file, line_no, any_value(line) AS line
    FROM review_dump_lines GROUP BY source_file, line_no
),
dump_marked AS (
    SELECT *, contains(line, ':') AS is_property,
           max(CASE WHEN NOT contains(line, ':') THEN line_no END)
               OVER (PARTITION BY source_file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS separator
    FROM dump_lines
),
dump_values AS (
    SELECT source_file, separator, line_no,
           array_to_string(list_transform(string_split(line, ':')[2:],
                           lambda x: regexp_replace(x, '^[ \t\r]+|[ \t\r]+$', '', 'g')), ': ') AS value
    FROM dump_marked WHERE is_property
),
records AS (
    SELECT r.source_file, r.line_no, c.tag AS category, r.fields
    FROM (
        SELECT source_file, min(line_no) AS line_no, list(value ORDER BY line_no) AS fields
        FROM dump_values GROUP BY source_file, separator
    ) r
    LEFT JOIN category_catalog c
      ON c.tag <> 'ALL' AND c.stem = regexp_extract(r.source_file, '^(.*)-[^-]*$', 1)
)
