-- The five raw tables as one, with every kind of quantity under one name.
exported AS (
    SELECT '' AS folder, * FROM (
        SELECT 'sales' AS source, * RENAME (quantity AS raw_qty) FROM invoice_lines
        UNION ALL BY NAME
        SELECT 'stock' AS source, * RENAME (available_qty AS raw_qty) FROM stock_levels
        UNION ALL BY NAME
        SELECT 'orders' AS source, * RENAME (pending_qty AS raw_qty) FROM purchase_order_lines
        UNION ALL BY NAME
        SELECT 'lots' AS source, * RENAME (lot_qty AS raw_qty) FROM stock_lots
        UNION ALL BY NAME
        SELECT 'snapshots' AS source, * RENAME (available_qty AS raw_qty) FROM stock_snapshots
    )
)
