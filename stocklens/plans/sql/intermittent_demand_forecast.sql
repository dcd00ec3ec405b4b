-- uses: table_rows typed_rows series_rows
SELECT product_code, count(*)::INT AS demand_months,
       list_reduce(list(qty::DOUBLE ORDER BY n), lambda a, b: a + 0.1 * (b - a)) AS demand_size,
       list_reduce(list(gap::DOUBLE ORDER BY n), lambda a, b: a + 0.1 * (b - a)) AS demand_interval,
       demand_size / demand_interval AS forecast_qty
FROM (SELECT *, n - lag(n, 1, 0) OVER (PARTITION BY product_code ORDER BY n) AS gap
      FROM series WHERE qty > 0)
GROUP BY product_code HAVING count(*) <= 27
