-- uses: table_rows typed_rows
SELECT product_code,
       first(stripped_name ORDER BY place) FILTER (stripped_name IS NOT NULL) AS product_name,
       first(source ORDER BY place) FILTER (stripped_name IS NOT NULL) AS name_source,
       first(brand ORDER BY place) FILTER (brand IS NOT NULL) AS brand,
       first(source ORDER BY place) FILTER (brand IS NOT NULL) AS brand_source,
       count(DISTINCT stripped_name) AS n_names, count(DISTINCT brand) AS n_brands
FROM (SELECT *, [list_position(['lots', 'sales', 'stock', 'orders'], source), src_order] AS place
      FROM coded)
GROUP BY ALL
