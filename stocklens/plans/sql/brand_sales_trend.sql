-- uses: table_rows typed_rows series_rows
SELECT brand, axis.month,
       sum(if(sales.month = axis.month AND qty > 0, qty, 0))::BIGINT AS sold_qty,
       sum(if(sales.month = axis.month AND qty < 0, -qty, 0))::BIGINT AS returned_qty,
       sold_qty - returned_qty AS net_qty,
       sum(if(sales.month = axis.month - INTERVAL 1 YEAR, qty, 0))::BIGINT AS prior_qty,
       if(prior_qty > 0, (net_qty - prior_qty) / prior_qty, NULL) AS growth
FROM sales, axis
WHERE displayed AND sales.month BETWEEN '2022-11-01' AND '2024-10-01'
GROUP BY brand, axis.month
