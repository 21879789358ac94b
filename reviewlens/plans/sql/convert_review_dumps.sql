WITH {dump_records}
SELECT source_file, line_no, category, fields FROM records
