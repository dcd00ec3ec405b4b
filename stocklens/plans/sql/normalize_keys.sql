-- uses: table_rows typed_rows
SELECT source, raw_code AS raw_value, product_code, count(*) AS n_rows FROM coded GROUP BY ALL
