-- uses: table_rows typed_rows
-- Sells the lots one after another, as the definition reads.
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT src_order, product_code, expiry_date, qty AS lot_qty,
           (greatest(total_qty, 0)::HUGEINT * greatest(expiry_date - DATE '2024-10-15', 0)
               // 366)::BIGINT AS demand_until_expiry,
           row_number() OVER (PARTITION BY product_code ORDER BY expiry_date, src_order) AS turn
    FROM lots LEFT JOIN demand USING (product_code)
    WHERE qty > 0 AND expiry_date IS NOT NULL
),
sold(product_code, turn, sellable_qty, sold_before) AS (
    SELECT DISTINCT product_code, 0::BIGINT, 0::BIGINT, 0::BIGINT FROM queue
    UNION ALL
    SELECT queue.product_code, queue.turn,
           least(lot_qty, demand_until_expiry - sold.sold_before - sold.sellable_qty),
           sold.sold_before + sold.sellable_qty
    FROM sold JOIN queue ON queue.product_code = sold.product_code AND queue.turn = sold.turn + 1
)
SELECT src_order, product_code, expiry_date, lot_qty, demand_until_expiry, sellable_qty,
       lot_qty - sellable_qty AS at_risk_qty
FROM queue JOIN sold USING (product_code, turn)
