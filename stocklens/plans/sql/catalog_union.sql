-- uses: table_rows typed_rows
SELECT source, list_position(['lots', 'sales', 'stock', 'orders'], source) AS priority,
       product_code, product_name, min(src_order) AS first_src_order
FROM coded GROUP BY ALL
