-- uses: table_rows typed_rows priced_rows
SELECT *, row_number() OVER ranking AS position,
       (sum(sales_value * 100) OVER ranking)::HUGEINT
           / nullif((sum(sales_value * 100) OVER ())::HUGEINT, 0) AS cumulative_share,
       'ABC'[1 + (cumulative_share > 0.35)::INT + (cumulative_share > 0.75)::INT] AS abc_value
FROM (SELECT product_code, coalesce(sum(amount), 0) AS sales_value,
             count(*) - count(amount) AS unpriced_lines
      FROM priced GROUP BY ALL)
WINDOW ranking AS (ORDER BY sales_value DESC, product_code)
