-- The four exports as one table, with the retail counter's lines among the sales.
exported AS (
    SELECT '' AS folder, * FROM (
        SELECT 'sales' AS source, * RENAME (quantity AS raw_qty) FROM invoice_lines
        UNION ALL BY NAME
        SELECT 'sales' AS source, * RENAME (quantity AS raw_qty) FROM counter_sales
        UNION ALL BY NAME
        SELECT 'stock' AS source, * FROM stock_levels
        UNION ALL BY NAME
        SELECT 'orders' AS source, * FROM purchase_order_lines
        UNION ALL BY NAME
        SELECT 'lots' AS source, * FROM stock_lots
    )
)
