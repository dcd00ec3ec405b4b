-- uses: table_rows typed_rows
SELECT src_order, product_code, invoice_date, qty AS quantity, median_qty, n_lines
FROM sales
JOIN (SELECT product_code, list(qty ORDER BY qty)[(count(*) + 1) // 2] AS median_qty,
             count(*) AS n_lines
      FROM sales WHERE qty > 0 GROUP BY product_code) USING (product_code)
WHERE n_lines >= 10 AND qty > 10::HUGEINT * median_qty
