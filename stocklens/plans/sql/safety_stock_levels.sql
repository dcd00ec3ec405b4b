-- uses: table_rows typed_rows
WITH daily AS (
    SELECT product_code, invoice_date, coalesce(sum(qty), 0) AS qty
    FROM (SELECT product_code, DATE '2023-11-01' + unnest(range(366))::INT AS invoice_date
          FROM demand WHERE total_qty > 0)
    LEFT JOIN sales USING (product_code, invoice_date)
    GROUP BY ALL
)
SELECT product_code, avg(qty) AS daily_mean, stddev_samp(qty) AS daily_stddev,
       1.65 * daily_stddev * sqrt(60) AS safety_stock,
       60 * daily_mean + safety_stock AS reorder_point
FROM daily GROUP BY product_code
