-- uses: table_rows typed_rows
WITH checked(source, src_order, column_name, raw_value, valid, truncated) AS (
    SELECT source, src_order, 'product_code', raw_code, true, false
    FROM typed WHERE source <> 'snapshots'
    UNION ALL
    SELECT source, src_order,
           CASE source WHEN 'sales' THEN 'quantity' WHEN 'stock' THEN 'available_qty'
                       ELSE 'lot_qty' END,
           raw_qty, valid_qty IS NOT NULL, truncated
    FROM typed WHERE source IN ('sales', 'stock', 'lots')
    UNION ALL
    SELECT source, src_order, 'invoice_date', raw_date, invoice_date IS NOT NULL, false
    FROM typed WHERE source = 'sales'
    UNION ALL
    SELECT source, src_order, 'last_purchase_date', raw_purchase_date,
           last_purchase_date IS NOT NULL, false
    FROM typed WHERE source = 'lots'
)
SELECT CASE source WHEN 'sales' THEN 'invoice_lines' WHEN 'stock' THEN 'stock_levels'
                   WHEN 'lots' THEN 'stock_lots' ELSE 'purchase_order_lines' END AS table_name,
       src_order, column_name, raw_value,
       CASE WHEN regexp_full_match(coalesce(raw_value, ''), '[\s\v\x85\pZ]*') THEN 'blank'
            WHEN NOT valid THEN 'invalid' WHEN truncated THEN 'truncated' END AS problem
FROM checked WHERE problem IS NOT NULL
