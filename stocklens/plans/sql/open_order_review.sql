-- uses: table_rows typed_rows product_rows
SELECT src_order, product_code, po_number, pending_qty,
       (least(so_far, need) - least(so_far - pending_qty, need))::BIGINT AS needed_qty,
       pending_qty - needed_qty AS surplus_qty
FROM (
    SELECT src_order, product_code, po_number, greatest(qty, 0) AS pending_qty,
           sum(greatest(qty, 0)) OVER (PARTITION BY product_code ORDER BY src_order) AS so_far,
           if(positions.is_inactive, 0, greatest(total_qty - available_qty, 0)) AS need
    FROM open_lines JOIN positions USING (product_code)
)
