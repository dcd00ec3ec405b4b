-- uses: table_rows typed_rows
SELECT product_code, is_inactive, available_qty, units AS total_qty,
       if(units > 0, 'excess', 'dead') AS kind, available_qty - greatest(units, 0) AS excess_qty,
       (SELECT max(invoice_date) FROM sales
        WHERE sales.product_code = held.product_code AND qty > 0 AND invoice_date <= '2024-10-31')
           AS last_sale_date
FROM (SELECT *, coalesce(total_qty, 0) AS units
      FROM first_stock LEFT JOIN demand USING (product_code)) AS held
WHERE available_qty > 0 AND available_qty > units
