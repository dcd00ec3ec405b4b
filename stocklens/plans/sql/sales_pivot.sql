-- uses: table_rows typed_rows report_rows
SELECT * EXCLUDE (folder, has_sale) FROM pivoted
