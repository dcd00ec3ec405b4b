-- uses: file_rows typed_rows sound_folders
SELECT folder, source,
       CASE WHEN fields IS NULL THEN 'not_loaded'
            WHEN source = 'lots' AND folder NOT IN (SELECT folder FROM exported WHERE source = 'lots')
                 THEN 'no_rows'
            WHEN source = 'lots' AND 'Marca' NOT IN fields THEN 'no_brand_column'
            WHEN source = 'stock' AND 'Inativo' NOT IN fields THEN 'no_inactive_column' END AS warning
FROM (FROM sound_folders, (VALUES ('stock'), ('orders'), ('lots')) AS kinds(source))
LEFT JOIN (FROM split_lines WHERE src_order = 0) USING (folder, source)
WHERE warning IS NOT NULL
