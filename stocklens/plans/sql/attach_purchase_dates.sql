-- uses: table_rows typed_rows
SELECT DISTINCT stock.src_order, product_code, stock.qty AS available_qty,
       lots.long_purchase_date AS purchase_date
FROM stock LEFT JOIN lots USING (product_code)
