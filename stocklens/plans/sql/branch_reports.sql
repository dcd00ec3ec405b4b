-- uses: file_rows typed_rows report_rows
SELECT * FROM report
WHERE folder NOT IN (SELECT folder FROM typed WHERE missing_columns IS NOT NULL)
