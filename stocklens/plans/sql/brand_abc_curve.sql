-- uses: table_rows typed_rows priced_rows
SELECT brand, n_products, total_qty, sales_value,
       'ABC'[1 + (qty_share > 0.10)::INT + (qty_share > 0.20)::INT] AS class_qty,
       'ABC'[1 + (value_share > 0.35)::INT + (value_share > 0.75)::INT] AS class_value
FROM (
    SELECT brand, count(DISTINCT product_code) AS n_products, sum(qty)::BIGINT AS total_qty,
           coalesce(sum(amount), 0) AS sales_value,
           sum(total_qty) OVER (ORDER BY total_qty DESC, brand NULLS LAST)
               / nullif(sum(total_qty) OVER (), 0) AS qty_share,
           (sum(sales_value * 100) OVER (ORDER BY sales_value DESC, brand NULLS LAST))::HUGEINT
               / nullif((sum(sales_value * 100) OVER ())::HUGEINT, 0) AS value_share
    FROM priced GROUP BY brand
)
