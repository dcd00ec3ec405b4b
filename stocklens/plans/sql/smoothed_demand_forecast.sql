-- uses: table_rows typed_rows series_rows
WITH RECURSIVE started AS MATERIALIZED (
    SELECT product_code, list(greatest(qty, 0)::DOUBLE ORDER BY n)[min(n) FILTER (qty > 0):] AS units
    FROM series GROUP BY product_code HAVING max(qty) > 0
),
walk(product_code, units, alpha, n, level, squared_error) AS (
    SELECT product_code, units, unnest(range(1, 10)) / 10, 1, units[1], 0::DOUBLE FROM started
    UNION ALL
    SELECT product_code, units, alpha, n + 1, level + alpha * (units[n + 1] - level),
           squared_error + (units[n + 1] - level) * (units[n + 1] - level)
    FROM walk WHERE n < len(units)
),
best AS (
    FROM walk WHERE n = len(units)
    QUALIFY squared_error <= min(squared_error) OVER (PARTITION BY product_code) * (1 + 1e-9)
)
SELECT product_code, n AS n_months, alpha, squared_error, level AS forecast_qty FROM best
QUALIFY alpha = min(alpha) OVER (PARTITION BY product_code)
