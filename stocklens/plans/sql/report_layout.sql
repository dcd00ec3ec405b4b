-- uses: table_rows typed_rows report_rows
SELECT * EXCLUDE (folder) REPLACE (
           if(is_inactive, 'Inativo', 'Ativo') AS is_inactive,
           if(in_transit, 'Sim', 'Não') AS in_transit,
           if(reorder, 'Sim', 'Não') AS reorder,
           coalesce(active_month_avg::VARCHAR, '-') AS active_month_avg)
FROM report
