-- The report, join by join, separately for each folder.
pivoted AS (
    SELECT folder, product_code, true AS has_sale,
           sum(if(month = '2023-11-01', qty, 0))::BIGINT AS m_2023_11,
           sum(if(month = '2023-12-01', qty, 0))::BIGINT AS m_2023_12,
           sum(if(month = '2024-01-01', qty, 0))::BIGINT AS m_2024_01,
           sum(if(month = '2024-02-01', qty, 0))::BIGINT AS m_2024_02,
           sum(if(month = '2024-03-01', qty, 0))::BIGINT AS m_2024_03,
           sum(if(month = '2024-04-01', qty, 0))::BIGINT AS m_2024_04,
           sum(if(month = '2024-05-01', qty, 0))::BIGINT AS m_2024_05,
           sum(if(month = '2024-06-01', qty, 0))::BIGINT AS m_2024_06,
           sum(if(month = '2024-07-01', qty, 0))::BIGINT AS m_2024_07,
           sum(if(month = '2024-08-01', qty, 0))::BIGINT AS m_2024_08,
           sum(if(month = '2024-09-01', qty, 0))::BIGINT AS m_2024_09,
           sum(if(month = '2024-10-01', qty, 0))::BIGINT AS m_2024_10
    FROM sales GROUP BY folder, product_code
),
joined AS (
    SELECT folder, product_code, stock_src_order, order_src_order, sales_brand, stock_brand,
           coalesce(sales_brand, stock_brand) AS brand,
           product_name, po_number, lot_count, expiry, last_purchase_date,
           coalesce(s.available_qty, 0) AS available_qty,
           coalesce(s.is_inactive, false) AS is_inactive,
           coalesce(o.in_transit, false) AS in_transit,
           coalesce(COLUMNS('^m_'), 0)
    FROM (SELECT folder, product_code, src_order AS stock_src_order, qty AS available_qty,
                 is_inactive FROM stock) AS s
    FULL JOIN pivoted USING (folder, product_code)
    LEFT JOIN catalog USING (folder, product_code)
    FULL JOIN (SELECT folder, product_code, src_order AS order_src_order, po_number, in_transit
               FROM open_lines) AS o USING (folder, product_code)
    FULL JOIN lot_totals USING (folder, product_code)
    LEFT JOIN (SELECT DISTINCT folder, product_code, brand AS sales_brand FROM invoiced
               WHERE brand IS NOT NULL) USING (folder, product_code)
    LEFT JOIN (SELECT DISTINCT folder, product_code, brand AS stock_brand FROM stock
               WHERE brand IS NOT NULL) USING (folder, product_code)
),
advised AS (
    SELECT *,
           list_sum(months)::BIGINT AS total_qty,
           (list_sum([m FOR m IN months IF m > 0]) // len([m FOR m IN months IF m > 0]))::BIGINT
               AS active_month_avg,
           in_transit::BIGINT AS incoming_qty,
           available_qty + incoming_qty AS total_balance,
           if(total_qty > 0, round_even(total_balance / (total_qty / 12), 0), NULL) AS cover,
           if(cover > 0, TRY_CAST(cover AS BIGINT), NULL) AS cover_months,
           coalesce(cover BETWEEN 1 AND 5, false) AS reorder,
           greatest(total_qty - total_balance, 0) AS purchase_qty
    FROM (SELECT *, list_value(*COLUMNS('^m_')) AS months FROM joined)
),
ranked AS (
    SELECT *,
           count(*) OVER ranking AS position,
           (sum(total_qty) OVER ranking)::BIGINT AS running_total,
           (sum(total_qty) OVER (PARTITION BY folder))::BIGINT AS grand_total
    FROM advised
    WINDOW ranking AS (PARTITION BY folder ORDER BY total_qty DESC, product_code, stock_src_order,
                       order_src_order, sales_brand, stock_brand ROWS UNBOUNDED PRECEDING)
),
classed AS (
    SELECT *, running_total / nullif(grand_total, 0) AS share,
           'ABC'[1 + (share > 0.20)::INT + (share > 0.75)::INT] AS abc_qty,
           'ABC'[1 + (share > 0.35)::INT + (share > 0.75)::INT] AS abc_value,
           'ABC'[1 + (share > 0.10)::INT + (share > 0.20)::INT] AS abc_brand
    FROM ranked
),
report AS (
    SELECT folder, product_code, product_name, brand, is_inactive, in_transit, lot_count, expiry,
           po_number, incoming_qty, total_balance, cover_months, reorder, purchase_qty,
           last_purchase_date, abc_qty, abc_value, abc_brand, COLUMNS('^m_'), active_month_avg,
           total_qty, available_qty, position
    FROM classed
    WHERE folder IN (SELECT folder FROM sales)
      AND folder IN (SELECT folder FROM invoiced WHERE brand IS NOT NULL)
      AND folder IN (SELECT folder FROM stock WHERE brand IS NOT NULL)
)
