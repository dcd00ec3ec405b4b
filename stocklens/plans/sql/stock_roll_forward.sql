-- uses: table_rows typed_rows month_ends
WITH counted AS (
    SELECT product_code, month_ends.month, stock, max(snapshot_date) AS counted_on
    FROM month_ends JOIN snapshots USING (product_code)
    WHERE date_trunc('month', snapshot_date) = month_ends.month GROUP BY ALL
),
stretches AS (
    SELECT b.product_code, b.month, a.stock AS opening_qty, b.stock AS closing_qty,
           coalesce((SELECT sum(qty) FROM sales WHERE sales.product_code = b.product_code
                     AND invoice_date > a.counted_on AND invoice_date <= b.counted_on), 0)::BIGINT
               AS sold_qty
    FROM counted AS a JOIN counted AS b
      ON a.product_code = b.product_code AND date_diff('month', a.month, b.month) = 1
)
SELECT product_code, month, opening_qty, sold_qty,
       greatest(closing_qty - opening_qty + sold_qty, 0) AS implied_receipts,
       greatest(opening_qty - sold_qty - closing_qty, 0) AS implied_loss, closing_qty
FROM stretches
