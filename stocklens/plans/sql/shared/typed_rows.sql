-- The exported rows with every value read, and the per-source views of them.
stripped AS (
    SELECT * RENAME (product_code AS raw_code, brand AS raw_brand, invoice_date AS raw_date,
                     last_purchase_date AS raw_purchase_date, is_inactive AS raw_inactive,
                     in_transit AS raw_transit),
           [nullif(regexp_replace(t, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
            FOR t IN [product_code, brand, product_name, raw_qty, is_inactive]] AS bare
    FROM exported
),
-- A quantity is cut into its significant digits and the place of its decimal point.
dissected AS (
    SELECT *,
           regexp_full_match(bare[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS numeric,
           regexp_extract(bare[4], '^([+-]?)([0-9]*)\.?([0-9]*)[eE]?(.*)',
                          ['sign', 'whole', 'fraction', 'exponent']) AS piece,
           ltrim(piece['whole'] || piece['fraction'], '0') AS digits,
           length(digits) - length(piece['fraction'])
               + coalesce(TRY_CAST(piece['exponent'] AS DOUBLE), 0) AS point,
           [CASE WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                  AND t[-4:] BETWEEN '1678' AND '2261' THEN try_strptime(t, '%d/%m/%Y')::DATE END
            FOR t IN [raw_date, expiry, raw_purchase_date]] AS long_dates
    FROM stripped
),
typed AS (
    SELECT * EXCLUDE (bare, numeric, piece, digits, point, long_dates),
           upper(bare[1]) AS product_code,
           bare[2] AS brand,
           bare[3] AS stripped_name,
           regexp_replace(lower(bare[3]), '[\s\v\x85\pZ]+', ' ', 'g') AS name,
           CASE WHEN numeric AND (digits = '' OR point <= 0) THEN 0
                WHEN numeric AND point <= 19
                THEN TRY_CAST(piece['sign'] || rpad(digits, point::INT, '0') AS BIGINT)
           END AS valid_qty,
           coalesce(valid_qty, 0) AS qty,
           digits <> '' AND length(rtrim(digits, '0')) > point AS truncated,
           long_dates[1] AS invoice_date,
           date_trunc('month', long_dates[1])::DATE AS month,
           coalesce(long_dates[1] BETWEEN '2023-11-01' AND '2024-10-31', false) AS in_window,
           long_dates[2] AS expiry_date,
           long_dates[3] AS long_purchase_date,
           CASE WHEN regexp_full_match(raw_purchase_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
                THEN try_strptime(raw_purchase_date, '%d/%m/%y')::DATE END AS last_purchase_date,
           coalesce(lower(bare[5]) IN ('1', 'inativo', 'sim'), false) AS is_inactive,
           coalesce(contains(lower(raw_transit), 'sim'), false) AS in_transit,
           coalesce(status IN ('Pendente', 'Parcialm. Atend.'), false) AS is_open
    FROM dissected
),
coded AS (SELECT * FROM typed WHERE product_code IS NOT NULL AND source <> 'snapshots'),
invoiced AS (SELECT * FROM coded WHERE source = 'sales'),
sales AS (SELECT * FROM invoiced WHERE invoice_date IS NOT NULL),
stock AS (SELECT * FROM coded WHERE source = 'stock'),
open_lines AS (SELECT * FROM coded WHERE source = 'orders' AND is_open),
lots AS (SELECT * FROM coded WHERE source = 'lots'),
demand AS (
    SELECT product_code, sum(if(in_window, qty, 0))::BIGINT AS total_qty FROM sales GROUP BY ALL
),
first_stock AS (
    SELECT product_code, name, qty AS available_qty, is_inactive FROM stock
    QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY src_order) = 1
),
lot_totals AS (
    SELECT folder, product_code,
           first(brand ORDER BY src_order) FILTER (brand IS NOT NULL) AS brand,
           first(expiry ORDER BY src_order) FILTER (expiry IS NOT NULL) AS expiry,
           count(*) AS lot_count, sum(qty)::BIGINT AS lot_qty,
           max(last_purchase_date) AS last_purchase_date
    FROM lots GROUP BY ALL
),
catalog AS (
    SELECT folder, product_code, product_name, source FROM coded WHERE source IN ('lots', 'stock')
    QUALIFY row_number() OVER (PARTITION BY folder, product_code ORDER BY source, src_order) = 1
)
