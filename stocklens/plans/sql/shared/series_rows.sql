-- The 36 history months, and every sold product's units in each.
axis AS (
    SELECT n, (DATE '2021-10-01' + to_months(n::INT))::DATE AS month,
           strftime(month, '%B, %Y') AS label, n > 24 AS displayed
    FROM generate_series(1, 36) AS numbers(n)
),
series AS (
    SELECT product_code, n, axis.month, label, displayed,
           coalesce((SELECT sum(qty) FROM sales WHERE sales.product_code = demand.product_code
                                                  AND sales.month = axis.month), 0)::BIGINT AS qty
    FROM demand, axis
)
