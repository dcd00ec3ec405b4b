-- uses: table_rows typed_rows series_rows
SELECT month, label, displayed, count(qty) AS n_lines, coalesce(sum(qty), 0)::BIGINT AS qty
FROM axis LEFT JOIN sales USING (month) GROUP BY ALL
