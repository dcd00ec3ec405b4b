-- uses: table_rows typed_rows
SELECT source, src_order, raw_qty AS raw_value, qty
FROM typed WHERE source IN ('sales', 'stock', 'lots')
