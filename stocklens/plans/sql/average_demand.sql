-- uses: table_rows typed_rows
SELECT product_code, total_qty / 12 AS average_demand FROM demand
