-- uses: table_rows typed_rows product_rows
WITH RECURSIVE wanted AS MATERIALIZED (
    SELECT product_code, date_diff('month', DATE '2023-11-01', month) AS step,
           greatest(sum(qty), 0)::BIGINT AS units
    FROM sales GROUP BY 1, 2
),
plan AS (
    SELECT product_code, 0::BIGINT AS step, total_qty, incoming_qty AS due,
           on_order_qty - incoming_qty AS order_qty, 0::BIGINT AS received_qty,
           0::BIGINT AS demand_qty, 0::BIGINT AS unmet_qty, greatest(available_qty, 0) AS closing_qty
    FROM (SELECT *, transit_qty AS incoming_qty FROM positions) WHERE total_qty > 0
    UNION ALL
    SELECT product_code, step + 1, total_qty, order_qty,
           if(round_even((closing_qty + due + order_qty) / (total_qty / 12), 0) < 6,
              total_qty - closing_qty - due - order_qty, 0),
           due, coalesce(units, 0), greatest(coalesce(units, 0) - closing_qty - due, 0),
           greatest(closing_qty + due - coalesce(units, 0), 0)
    FROM plan LEFT JOIN wanted USING (product_code, step) WHERE step < 12
)
SELECT product_code, (DATE '2024-10-01' + to_months(step::INT))::DATE AS month,
       order_qty, received_qty, demand_qty, unmet_qty, closing_qty
FROM plan WHERE step > 0
