-- uses: table_rows typed_rows month_ends
WITH watched AS (
    SELECT product_code, stock, sum(qty) / 12 AS monthly
    FROM month_ends JOIN sales USING (product_code)
    WHERE month_ends.month = '2024-09-01' AND sales.month BETWEEN '2023-10-01' AND '2024-09-01'
    GROUP BY ALL HAVING stock > 0 AND sum(qty) > 0
),
drawn AS MATERIALIZED (
    SELECT product_code, src_order, received_at, stock, monthly,
           (stock - sum(qty) OVER (PARTITION BY product_code ORDER BY received_at, src_order))::BIGINT
               AS balance
    FROM sales JOIN watched USING (product_code) WHERE invoice_date >= '2024-10-01'
)
SELECT product_code, alert, src_order, received_at, balance FROM (
    SELECT *, 'out_of_stock' AS alert FROM drawn WHERE balance <= 0
    UNION ALL
    SELECT *, 'low_cover' FROM drawn
    WHERE round_even(stock / monthly, 0) >= 6 AND round_even(balance / monthly, 0) < 6
)
QUALIFY row_number() OVER (PARTITION BY product_code, alert ORDER BY received_at, src_order) = 1
