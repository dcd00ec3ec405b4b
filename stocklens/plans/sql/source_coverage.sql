-- uses: table_rows typed_rows
SELECT in_sales, in_stock, in_orders, in_lots, count(*) AS n_products,
       sum(units)::BIGINT AS total_qty
FROM (
    SELECT product_code, bool_or(source = 'sales') AS in_sales,
           bool_or(source = 'stock') AS in_stock, bool_or(source = 'orders') AS in_orders,
           bool_or(source = 'lots') AS in_lots, sum(if(in_window, qty, 0)) AS units
    FROM coded GROUP BY ALL
)
GROUP BY ALL
