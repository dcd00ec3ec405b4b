-- uses: table_rows typed_rows
SELECT brand,
       CASE WHEN days < 0 THEN 'expired' WHEN days <= 180 THEN 'within_180'
            WHEN days <= 365 THEN 'within_365' WHEN days > 365 THEN 'later'
            ELSE 'unknown' END AS bucket,
       count(*) AS n_lots, count(DISTINCT product_code) AS n_products, sum(qty)::BIGINT AS lot_qty
FROM (SELECT *, expiry_date - DATE '2024-10-15' AS days FROM lots WHERE qty > 0)
GROUP BY ALL
