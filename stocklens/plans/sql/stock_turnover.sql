-- uses: table_rows typed_rows month_ends
SELECT product_code, count(*)::INT AS n_months, avg(greatest(stock, 0)) AS average_stock,
       coalesce(any_value(sold), 0)::BIGINT AS sold_qty, sold_qty / nullif(average_stock, 0) AS turns
FROM month_ends
LEFT JOIN (SELECT product_code, sum(qty) AS sold FROM sales
           WHERE month BETWEEN '2023-10-01' AND '2024-09-01' GROUP BY ALL) USING (product_code)
WHERE month BETWEEN '2023-10-01' AND '2024-09-01'
GROUP BY product_code
