-- uses: table_rows typed_rows series_rows
WITH runs AS (
    SELECT axis.month AS report_month, product_code, sum(qty)::BIGINT AS total_qty,
           row_number() OVER ranking AS position,
           sum(total_qty) OVER ranking
               / nullif(sum(total_qty) OVER (PARTITION BY axis.month), 0) AS share,
           'ABC'[1 + (share > 0.20)::INT + (share > 0.75)::INT] AS abc_qty
    FROM axis JOIN sales ON date_diff('month', sales.month, axis.month) BETWEEN 0 AND 11
    WHERE n >= 12 GROUP BY axis.month, product_code
    WINDOW ranking AS (PARTITION BY axis.month ORDER BY sum(qty) DESC, product_code)
)
SELECT runs.* EXCLUDE (share), earlier.abc_qty AS previous_class
FROM runs LEFT JOIN runs AS earlier
  ON earlier.product_code = runs.product_code
 AND earlier.report_month = runs.report_month - INTERVAL 1 MONTH
