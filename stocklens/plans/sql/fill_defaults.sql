-- uses: table_rows typed_rows report_rows
SELECT product_code, stock_src_order, order_src_order, sales_brand, stock_brand,
       brand, po_number, lot_count, available_qty, is_inactive, in_transit, COLUMNS('^m_')
FROM joined
