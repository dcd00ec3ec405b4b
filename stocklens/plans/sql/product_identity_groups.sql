-- uses: table_rows typed_rows
WITH RECURSIVE names AS (SELECT DISTINCT product_code, name FROM coded),
reached(product_code, other) AS (
    SELECT DISTINCT product_code, product_code FROM names
    UNION
    SELECT reached.product_code, b.product_code
    FROM reached JOIN names AS a ON a.product_code = reached.other JOIN names AS b USING (name)
)
SELECT reached.product_code, min(other) AS group_code, count(*) AS group_size,
       coalesce(sum(total_qty), 0)::BIGINT AS group_qty
FROM reached LEFT JOIN demand ON demand.product_code = reached.other
GROUP BY ALL
