-- uses: table_rows typed_rows
SELECT src_order, raw_date AS raw_value, invoice_date, month FROM typed WHERE source = 'sales'
