-- uses: file_rows typed_rows
WITH counted AS (
    SELECT folder, source, max(missing_columns) AS missing_columns, count(*) AS n_rows,
           count(*) FILTER (product_code IS NULL) AS n_null_keys,
           count(*) FILTER (source <> 'orders' AND valid_qty IS NULL) AS n_bad_numbers,
           count(*) FILTER (source = 'sales' AND invoice_date IS NULL
                            OR source = 'lots' AND date_from <> 'none'
                               AND last_purchase_date IS NULL) AS n_bad_dates
    FROM typed GROUP BY ALL
),
overlong AS (SELECT folder, source, count(*) AS n FROM file_lines WHERE malformed GROUP BY ALL),
expected AS (
    SELECT DISTINCT folder, unnest(['sales', 'stock', 'orders', 'lots']) AS source FROM export_files
)
SELECT folder, source,
       CASE WHEN known_files.folder IS NULL THEN 'absent'
            WHEN file_bytes IS NULL THEN 'unreadable'
            WHEN counted.n_rows IS NULL THEN 'empty'
            WHEN missing_columns IS NOT NULL THEN 'missing_columns' ELSE 'ok' END AS state,
       missing_columns, coalesce(counted.n_rows, 0) AS n_rows,
       coalesce(overlong.n, 0) AS n_malformed,
       if(state = 'ok', counted.n_null_keys, 0) AS n_null_keys,
       if(state = 'ok', counted.n_bad_numbers, 0) AS n_bad_numbers,
       if(state = 'ok', counted.n_bad_dates, 0) AS n_bad_dates
FROM expected
LEFT JOIN known_files USING (folder, source)
LEFT JOIN counted USING (folder, source)
LEFT JOIN overlong USING (folder, source)
