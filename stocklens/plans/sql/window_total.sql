-- uses: table_rows typed_rows
SELECT * FROM demand
