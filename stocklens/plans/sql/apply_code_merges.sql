-- uses: rows_with_counter typed_rows
WITH RECURSIVE codes AS (
    SELECT product_code, max(invoice_date) FILTER (invoice_date <= '2024-10-31') AS last_sale
    FROM coded GROUP BY ALL
), standing AS (
    SELECT pair[1] AS a, pair[2] AS b, same_product
    FROM (
        SELECT *, list_sort([upper(regexp_replace(t, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
                             FOR t IN [code_a, code_b]]) AS pair
        FROM code_reviews
    )
    WHERE same_product IS NOT NULL AND pair[1] <> pair[2]
      AND pair[1] IN (SELECT product_code FROM codes) AND pair[2] IN (SELECT product_code FROM codes)
    QUALIFY row_number() OVER (PARTITION BY pair ORDER BY reviewed_on DESC, src_order DESC) = 1
), links AS (
    SELECT a, b FROM standing WHERE same_product
    UNION ALL
    SELECT b, a FROM standing WHERE same_product
), reached(product_code, other) AS (
    SELECT a, a FROM links
    UNION
    SELECT product_code, b FROM reached JOIN links ON a = other
), members AS (
    SELECT product_code, min(other) AS group_code FROM reached GROUP BY ALL
), disputed AS (
    SELECT one.group_code
    FROM standing JOIN members one ON one.product_code = a JOIN members two ON two.product_code = b
    WHERE NOT same_product AND one.group_code = two.group_code
), products AS (
    SELECT product_code, last_sale,
           CASE WHEN group_code IS NULL THEN 'single'
                WHEN group_code IN (SELECT * FROM disputed) THEN 'held' ELSE 'merged' END AS state,
           group_code
    FROM codes LEFT JOIN members USING (product_code)
), survivors AS (
    SELECT product_code, state, first(product_code) OVER (
               PARTITION BY if(state = 'merged', group_code, product_code)
               ORDER BY last_sale DESC NULLS LAST, product_code) AS surviving_code
    FROM products
), figures AS (
    SELECT surviving_code, sum(qty)::BIGINT AS total_qty,
           (sum(qty) FILTER (qty > 0) // count(*) FILTER (qty > 0))::BIGINT AS active_month_avg
    FROM (
        SELECT surviving_code, month, sum(qty) AS qty
        FROM sales JOIN survivors USING (product_code) WHERE in_window GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT product_code, surviving_code, state, coalesce(total_qty, 0) AS total_qty, active_month_avg
FROM survivors LEFT JOIN figures USING (surviving_code)
