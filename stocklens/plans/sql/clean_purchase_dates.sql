-- uses: table_rows typed_rows
SELECT src_order, raw_purchase_date AS raw_value, last_purchase_date
FROM typed WHERE source = 'lots'
