-- uses: table_rows typed_rows
SELECT src_order, product_code, brand, expiry, qty AS lot_qty, last_purchase_date FROM lots
