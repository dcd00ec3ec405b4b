-- uses: file_rows typed_rows
SELECT folder, src_order AS line_no, product_code, brand, expiry, qty AS lot_qty,
       last_purchase_date, date_from
FROM lots WHERE missing_columns IS NULL
