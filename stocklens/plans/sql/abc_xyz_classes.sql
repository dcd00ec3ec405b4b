-- uses: table_rows typed_rows series_rows
SELECT product_code, total_qty, 'ABC'[1 + (share > 0.20)::INT + (share > 0.75)::INT] AS abc_qty,
       if(total_qty > 0, deviation / (total_qty / 12), NULL) AS variation,
       CASE WHEN total_qty <= 0 THEN NULL
            WHEN 48 * squares <= 5::HUGEINT * total_qty * total_qty THEN 'X'
            WHEN 6 * squares <= 1::HUGEINT * total_qty * total_qty THEN 'Y' ELSE 'Z' END AS xyz
FROM (
    SELECT product_code, sum(qty)::BIGINT AS total_qty, stddev_pop(qty) AS deviation,
           sum(qty::HUGEINT * qty) AS squares,
           sum(total_qty) OVER (ORDER BY total_qty DESC, product_code)
               / nullif(sum(total_qty) OVER (), 0) AS share
    FROM series WHERE displayed GROUP BY product_code
)
