-- uses: table_rows typed_rows product_rows
SELECT product_code, brand, total_qty, row_number() OVER ranking AS position,
       (sum(total_qty) OVER (PARTITION BY brand))::BIGINT AS brand_total,
       sum(total_qty) OVER ranking / nullif(brand_total, 0) AS cumulative_share,
       'ABC'[1 + (cumulative_share > 0.10)::INT + (cumulative_share > 0.20)::INT] AS abc_brand
FROM demand LEFT JOIN first_brands USING (product_code)
WINDOW ranking AS (PARTITION BY brand ORDER BY total_qty DESC, product_code)
