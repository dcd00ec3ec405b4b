-- The export files split into lines and fields; "exported" holds their well-formed lines.
known_files AS (
    SELECT folder, source, file_bytes,
           array_to_string([chr(('0x' || pair)::INT)
                            FOR pair IN regexp_extract_all(hex(file_bytes), '..')], '') AS content
    FROM export_files
    JOIN (VALUES ('TI-PBI_VendasProdutos.txt', 'sales'), ('CF_TI-PBI_Estoque.txt', 'stock'),
                 ('TI-PBI_ItensOrdensCompras.txt', 'orders'), ('TI-PBI_EstoqueLote.txt', 'lots')
         ) AS kinds(file_name, source) USING (file_name)
),
split_lines AS (
    SELECT folder, source, number - 1 AS src_order,
           [CASE WHEN regexp_full_match(f, '"([^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line || '|', '("(?:[^"]|"")*"|[^|]*)\|', 1)] AS fields
    FROM known_files,
         unnest([l FOR l IN regexp_split_to_array(content, '\r?\n') IF l <> ''])
             WITH ORDINALITY AS numbered(line, number)
),
file_lines AS (
    SELECT folder, source, body.src_order, head.fields AS header,
           len(body.fields) > len(header) AS malformed,
           [CASE WHEN f NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None')
                 THEN f END FOR f IN body.fields] AS v,
           CASE source WHEN 'sales' THEN 'Código Prod/Serv' WHEN 'orders' THEN 'Cód.Pr.Sv.'
                       ELSE 'Código Produto' END AS code_header,
           CASE source WHEN 'sales' THEN 'Nome Prod/Serv' WHEN 'orders' THEN 'Produto/Sv.'
                       ELSE 'Nome do Produto' END AS name_header,
           CASE source WHEN 'sales' THEN 'Quantidade' WHEN 'stock' THEN 'Qtde Disponível'
                       WHEN 'lots' THEN if('S' IN header, 'S', 'Disponível') END AS qty_header
    FROM split_lines AS body JOIN split_lines AS head USING (folder, source)
    WHERE head.src_order = 0 AND body.src_order > 0
),
exported AS (
    SELECT folder, source, src_order,
           v[list_position(header, code_header)] AS product_code,
           v[list_position(header, name_header)] AS product_name,
           if(source <> 'orders', v[list_position(header, 'Marca')], NULL) AS brand,
           v[list_position(header, qty_header)] AS raw_qty,
           v[list_position(header, 'Data Emissão NF')] AS invoice_date,
           v[list_position(header, 'Inativo')] AS is_inactive,
           v[list_position(header, 'Situação')] AS status,
           if(source = 'orders', v[list_position(header, 'Nr.OC')], NULL) AS po_number,
           v[list_position(header, 'Em Trânsito')] AS in_transit,
           v[list_position(header, 'Validade')] AS expiry,
           v[coalesce(list_position(header, 'Data Última Compra'), 8)] AS last_purchase_date,
           CASE WHEN 'Data Última Compra' IN header THEN 'name'
                WHEN len(header) >= 8 THEN 'position' ELSE 'none' END AS date_from,
           nullif(concat_ws(',',
               if(source = 'stock' AND qty_header NOT IN header, 'available_qty', NULL),
               if(source IN ('sales', 'stock') AND 'Marca' NOT IN header, 'brand', NULL),
               if(source = 'lots' AND 'Validade' NOT IN header, 'expiry', NULL),
               if(source = 'orders' AND 'Em Trânsito' NOT IN header, 'in_transit', NULL),
               if(source = 'sales' AND 'Data Emissão NF' NOT IN header, 'invoice_date', NULL),
               if(source = 'lots' AND qty_header NOT IN header, 'lot_qty', NULL),
               if(source = 'orders' AND 'Nr.OC' NOT IN header, 'po_number', NULL),
               if(code_header NOT IN header, 'product_code', NULL),
               if(source IN ('stock', 'lots') AND name_header NOT IN header, 'product_name', NULL),
               if(source = 'sales' AND qty_header NOT IN header, 'quantity', NULL),
               if(source = 'orders' AND 'Situação' NOT IN header, 'status', NULL)
           ), '') AS missing_columns
    FROM file_lines WHERE NOT malformed
)
