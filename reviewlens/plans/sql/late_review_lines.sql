WITH {typed_reviews},
valid AS (SELECT * FROM typed WHERE review_time >= 0 AND review_time < 253402300800),
horizons AS (
    SELECT v.source_file, v.line_no,
           (SELECT max(w.review_time) FROM valid w
            WHERE w.category IS NOT DISTINCT FROM v.category AND w.file_modified < v.file_modified) AS horizon
    FROM valid v
)
SELECT v.source_file, v.line_no, v.category, v.review_time, (h.horizon - v.review_time) / 86400.0 AS behind_days
FROM valid v JOIN horizons h USING (source_file, line_no)
WHERE v.review_time < h.horizon
