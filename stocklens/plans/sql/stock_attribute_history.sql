-- uses: table_rows typed_rows month_ends
WITH daily AS (
    SELECT product_code, snapshot_date, brand, is_inactive FROM snapshots
    QUALIFY row_number() OVER (PARTITION BY product_code, snapshot_date ORDER BY src_order) = 1
),
changes AS (
    FROM daily WINDOW by_date AS (PARTITION BY product_code ORDER BY snapshot_date)
    QUALIFY lag(brand) OVER by_date IS DISTINCT FROM brand
         OR lag(is_inactive) OVER by_date IS DISTINCT FROM is_inactive
)
SELECT product_code, (row_number() OVER by_date)::INT AS version, brand, is_inactive,
       snapshot_date AS valid_from, lead(snapshot_date) OVER by_date AS valid_to
FROM changes WINDOW by_date AS (PARTITION BY product_code ORDER BY snapshot_date)
