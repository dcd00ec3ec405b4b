-- uses: table_rows typed_rows
SELECT product_code, product_name, lot_count, expiry, last_purchase_date
FROM catalog FULL JOIN lot_totals USING (product_code)
