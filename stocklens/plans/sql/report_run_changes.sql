-- uses: table_rows typed_rows month_ends
WITH runs AS (
    SELECT 'old' AS run, product_code, coalesce(stock, 0) AS stock, units
    FROM (SELECT product_code,
                 sum(if(month BETWEEN '2023-10-01' AND '2024-09-01', qty, 0))::BIGINT AS units
          FROM sales GROUP BY ALL)
    LEFT JOIN (FROM month_ends WHERE month = '2024-09-01') USING (product_code)
    UNION ALL
    SELECT 'new', product_code, coalesce(available_qty, 0), total_qty
    FROM demand LEFT JOIN first_stock USING (product_code)
),
rated AS (
    SELECT *, if(units > 0, round_even(stock / (units / 12), 0) BETWEEN 1 AND 5, false) AS reorder,
           sum(units) OVER (PARTITION BY run ORDER BY units DESC, product_code)
               / nullif(sum(units) OVER (PARTITION BY run), 0) AS share,
           'ABC'[1 + (share > 0.20)::INT + (share > 0.75)::INT] AS abc
    FROM runs
)
SELECT product_code, a.units AS old_qty, b.units AS new_qty, a.reorder AS old_reorder,
       b.reorder AS new_reorder, a.abc AS old_class, b.abc AS new_class
FROM rated AS a JOIN rated AS b USING (product_code)
WHERE a.run = 'old' AND b.run = 'new' AND (a.reorder <> b.reorder OR a.abc IS DISTINCT FROM b.abc)
