-- uses: table_rows typed_rows report_rows
SELECT * EXCLUDE (folder) FROM report
