-- uses: table_rows typed_rows
SELECT product_code, month, sum(qty)::BIGINT AS qty, count(*) AS n_lines,
       max(received_at) AS last_received_at
FROM sales GROUP BY ALL
