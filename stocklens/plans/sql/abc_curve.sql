-- uses: table_rows typed_rows
SELECT *, row_number() OVER ranking AS position,
       (sum(total_qty) OVER ranking)::BIGINT AS running_qty,
       (sum(total_qty) OVER ())::BIGINT AS grand_total,
       running_qty / nullif(grand_total, 0) AS cumulative_share,
       'ABC'[1 + (cumulative_share > 0.20)::INT + (cumulative_share > 0.75)::INT] AS abc_qty,
       'ABC'[1 + (cumulative_share > 0.35)::INT + (cumulative_share > 0.75)::INT] AS abc_value,
       'ABC'[1 + (cumulative_share > 0.10)::INT + (cumulative_share > 0.20)::INT] AS abc_brand
FROM demand WINDOW ranking AS (ORDER BY total_qty DESC, product_code)
