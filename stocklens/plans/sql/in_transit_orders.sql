-- uses: table_rows typed_rows
SELECT src_order, product_code, status, raw_transit AS raw_value, in_transit
FROM coded WHERE source = 'orders'
