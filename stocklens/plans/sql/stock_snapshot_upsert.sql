-- uses: table_rows typed_rows month_ends
SELECT product_code, product_name, brand, qty AS available_qty, is_inactive,
       min(snapshot_date) OVER (PARTITION BY product_code) AS first_seen,
       snapshot_date AS last_seen, snapshot_date = max(snapshot_date) OVER () AS listed
FROM snapshots
QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY snapshot_date DESC, src_order) = 1
