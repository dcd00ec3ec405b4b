-- uses: table_rows typed_rows
SELECT src_order,
       min(src_order) OVER (PARTITION BY invoice_no, product_code, invoice_date, qty, unit_price)
           AS original_src_order,
       invoice_no, product_code, invoice_date, qty AS quantity
FROM sales WHERE regexp_matches(invoice_no, '[^\s\v\x85\pZ]')
QUALIFY src_order <> original_src_order
