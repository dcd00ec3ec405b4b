-- uses: table_rows typed_rows series_rows
SELECT product_code,
       (sum(qty) FILTER (qty > 0) // count(*) FILTER (qty > 0))::BIGINT AS active_month_avg
FROM series WHERE displayed GROUP BY product_code
