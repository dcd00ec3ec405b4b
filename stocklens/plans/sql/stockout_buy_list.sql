-- uses: table_rows typed_rows product_rows
SELECT * EXCLUDE (cover) FROM (
    SELECT product_code, is_inactive, available_qty + transit_lines AS total_balance, total_qty,
           if(total_qty > 0, round_even(total_balance / (total_qty / 12), 0), NULL) AS cover,
           CASE WHEN total_balance <= 0 THEN 'out_of_stock' WHEN cover = 0 THEN 'nearly_out'
                ELSE 'low_cover' END AS reason,
           total_qty - total_balance AS purchase_qty
    FROM positions
)
WHERE cover < 6
