-- uses: table_rows typed_rows report_rows
SELECT count(*) AS n_rows, coalesce(sum(total_qty), 0)::BIGINT AS grand_total FROM advised
