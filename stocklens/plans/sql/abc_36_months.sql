-- uses: table_rows typed_rows
SELECT product_code, qty_36, qty_12,
       'ABC'[1 + (share_36 > 0.20)::INT + (share_36 > 0.75)::INT] AS class_36,
       'ABC'[1 + (share_12 > 0.20)::INT + (share_12 > 0.75)::INT] AS class_12
FROM (
    SELECT product_code,
           sum(if(month BETWEEN '2021-11-01' AND '2024-10-01', qty, 0))::BIGINT AS qty_36,
           sum(if(in_window, qty, 0))::BIGINT AS qty_12,
           sum(qty_36) OVER (ORDER BY qty_36 DESC, product_code)
               / nullif(sum(qty_36) OVER (), 0) AS share_36,
           sum(qty_12) OVER (ORDER BY qty_12 DESC, product_code)
               / nullif(sum(qty_12) OVER (), 0) AS share_12
    FROM sales GROUP BY product_code
)
