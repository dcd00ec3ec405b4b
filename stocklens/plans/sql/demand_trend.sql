-- uses: table_rows typed_rows series_rows
SELECT product_code,
       CASE WHEN abs(COLUMNS(* EXCLUDE (product_code))) < 1e-6 THEN 0
            ELSE COLUMNS(* EXCLUDE (product_code)) END
FROM (
    SELECT *, list_sum([greatest(intercept + slope * m, 0) FOR m IN range(37, 49)]) AS next_12_qty
    FROM (SELECT product_code, regr_slope(qty, n) AS slope, regr_intercept(qty, n) AS intercept
          FROM series GROUP BY ALL)
    WHERE product_code IN (SELECT product_code FROM sales JOIN axis USING (month))
)
