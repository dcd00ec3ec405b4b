-- uses: table_rows typed_rows product_rows
SELECT * EXCLUDE (cover) FROM (
    SELECT product_code, available_qty, on_order_qty, transit_qty AS incoming_qty,
           available_qty + transit_qty AS total_balance, total_qty,
           if(total_qty > 0, round_even(total_balance / (total_qty / 12), 0), NULL) AS cover,
           if(cover > 0, TRY_CAST(cover AS BIGINT), NULL) AS cover_months,
           coalesce(cover BETWEEN 1 AND 5, false) AS reorder,
           greatest(total_qty - total_balance, 0) AS purchase_qty
    FROM positions
)
