-- uses: table_rows typed_rows
SELECT * EXCLUDE (folder) FROM lot_totals
