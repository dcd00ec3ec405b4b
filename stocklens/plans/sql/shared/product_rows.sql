-- Stock, orders, demand and buy advice with one row per product.
first_brands AS (
    SELECT product_code, first(brand ORDER BY source, src_order) AS brand
    FROM coded WHERE source IN ('sales', 'stock') AND brand IS NOT NULL GROUP BY ALL
),
ordered AS (
    SELECT product_code, count(*) AS open_lines, count(*) FILTER (in_transit) AS transit_lines,
           sum(greatest(qty, 0))::BIGINT AS on_order_qty,
           sum(if(in_transit, greatest(qty, 0), 0))::BIGINT AS transit_qty
    FROM open_lines GROUP BY ALL
),
positions AS (
    SELECT product_code, coalesce(is_inactive, false) AS is_inactive,
           coalesce(COLUMNS('_(qty|lines)$'), 0)
    FROM first_stock FULL JOIN demand USING (product_code) FULL JOIN ordered USING (product_code)
),
all_positions AS (
    SELECT product_code, brand, coalesce(is_inactive, false) AS is_inactive,
           coalesce(COLUMNS('_(qty|lines)$'), 0)
    FROM positions
    FULL JOIN (SELECT DISTINCT product_code FROM lots) USING (product_code)
    LEFT JOIN first_brands USING (product_code)
),
product_report AS (
    SELECT * EXCLUDE (cover, share) FROM (
        SELECT product_code, brand, is_inactive, available_qty, open_lines,
               transit_lines AS incoming_qty, available_qty + transit_lines AS total_balance,
               total_qty,
               if(total_qty > 0, round_even(total_balance / (total_qty / 12), 0), NULL) AS cover,
               if(cover > 0, TRY_CAST(cover AS BIGINT), NULL) AS cover_months,
               coalesce(cover BETWEEN 1 AND 5, false) AS reorder,
               greatest(total_qty - total_balance, 0) AS purchase_qty,
               sum(total_qty) OVER (ORDER BY total_qty DESC, product_code)
                   / nullif(sum(total_qty) OVER (), 0) AS share,
               'ABC'[1 + (share > 0.20)::INT + (share > 0.75)::INT] AS abc_qty
        FROM all_positions
    )
)
