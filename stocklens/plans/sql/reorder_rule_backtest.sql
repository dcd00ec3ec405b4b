-- uses: table_rows typed_rows month_ends
WITH cases AS (
    SELECT product_code, opening.month, opening.stock, min(later.stock) <= 0 AS ran_out
    FROM month_ends AS opening JOIN month_ends AS later USING (product_code)
    WHERE opening.stock > 0 AND date_diff('month', opening.month, later.month) BETWEEN 1 AND 3
    GROUP BY ALL HAVING count(*) = 3
),
rated AS (
    SELECT *, if(units > 0, round_even(stock / (units / 12), 0) BETWEEN 1 AND 5, false) AS flagged
    FROM (SELECT *, (SELECT sum(qty) FROM sales WHERE sales.product_code = cases.product_code
                     AND date_diff('month', sales.month, cases.month) BETWEEN 0 AND 11) AS units
          FROM cases)
)
SELECT month, count(*) FILTER (flagged AND ran_out) AS flagged_out,
       count(*) FILTER (flagged AND NOT ran_out) AS flagged_ok,
       count(*) FILTER (NOT flagged AND ran_out) AS unflagged_out,
       count(*) FILTER (NOT flagged AND NOT ran_out) AS unflagged_ok
FROM rated GROUP BY ALL
