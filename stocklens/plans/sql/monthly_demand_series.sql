-- uses: table_rows typed_rows series_rows
SELECT * EXCLUDE (n) FROM series
