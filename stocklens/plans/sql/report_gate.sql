-- uses: file_rows typed_rows
SELECT folder, reason IS NULL AS can_report, reason FROM (
    SELECT DISTINCT folder,
           CASE WHEN folder IN (SELECT folder FROM typed WHERE missing_columns IS NOT NULL)
                     THEN 'missing_columns'
                WHEN folder NOT IN (SELECT folder FROM sales) THEN 'no_sales'
                WHEN folder NOT IN (SELECT folder FROM stock) THEN 'no_stock'
                WHEN folder NOT IN (SELECT folder FROM invoiced WHERE brand IS NOT NULL)
                     THEN 'no_sales_brands'
                WHEN folder NOT IN (SELECT folder FROM stock WHERE brand IS NOT NULL)
                     THEN 'no_stock_brands' END AS reason
    FROM export_files
)
