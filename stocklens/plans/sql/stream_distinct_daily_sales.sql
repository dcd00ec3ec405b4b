-- uses: table_rows typed_rows
SELECT invoice_date, count(*) AS n_lines, sum(greatest(qty, 0))::BIGINT AS sold_qty,
       sum(greatest(-qty, 0))::BIGINT AS returned_qty
FROM (SELECT DISTINCT invoice_no, product_code, invoice_date, qty, unit_price,
             if(regexp_matches(invoice_no, '[^\s\v\x85\pZ]'), NULL, src_order)
      FROM sales)
GROUP BY ALL
