-- uses: table_rows typed_rows report_rows
SELECT '2024-10-15_00-00-00' AS run_stamp, position, product_code, product_name, brand, po_number,
       total_qty, total_balance, cover_months, reorder, purchase_qty, abc_qty
FROM report
