-- uses: table_rows typed_rows series_rows
SELECT product_code, sum(qty)::BIGINT AS total_qty, sum(qty) / 12 AS average_demand,
       (count(*) FILTER (qty > 0))::INT AS active_months,
       (sum(qty) FILTER (qty > 0) // active_months)::BIGINT AS active_month_avg
FROM series WHERE displayed GROUP BY product_code
