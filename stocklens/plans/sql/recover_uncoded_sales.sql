-- uses: table_rows typed_rows
SELECT lost.src_order, lost.qty AS quantity, count(DISTINCT known.product_code) AS n_candidates,
       if(n_candidates = 1, min(known.product_code), NULL) AS product_code,
       CASE n_candidates WHEN 0 THEN 'unknown' WHEN 1 THEN 'recovered' ELSE 'ambiguous' END
           AS outcome
FROM (FROM typed WHERE source = 'sales' AND product_code IS NULL) AS lost
LEFT JOIN (FROM coded WHERE source IN ('stock', 'lots')) AS known USING (name)
GROUP BY lost.src_order, lost.qty
