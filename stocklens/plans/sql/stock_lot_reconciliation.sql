-- uses: table_rows typed_rows
SELECT product_code, available_qty, lot_qty, coalesce(lot_count, 0) AS lot_count,
       coalesce(available_qty, 0) - coalesce(lot_qty, 0) AS difference,
       CASE WHEN lot_qty IS NULL THEN 'no_lots' WHEN available_qty IS NULL THEN 'no_stock_row'
            WHEN difference = 0 THEN 'match' ELSE 'mismatch' END AS outcome
FROM first_stock FULL JOIN lot_totals USING (product_code)
