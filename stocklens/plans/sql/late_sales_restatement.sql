-- uses: table_rows typed_rows
SELECT *, (sum(qty) OVER (PARTITION BY month ORDER BY lag_months))::BIGINT AS known_qty,
       known_qty / nullif(sum(qty) OVER (PARTITION BY month), 0) AS known_share
FROM (
    SELECT month, greatest(date_diff('month', month, received_at::DATE), 0)::INT AS lag_months,
           count(*) AS n_lines, sum(qty)::BIGINT AS qty
    FROM sales GROUP BY ALL
)
