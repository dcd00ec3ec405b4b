-- uses: table_rows typed_rows
SELECT product_code, sum(qty)::BIGINT AS standard_qty, sum(local_units)::BIGINT AS local_qty,
       count(*) FILTER (qty <> local_units) AS changed_lines
FROM (
    SELECT *,
           regexp_extract(raw_qty, '^[\s\v\x85\pZ]*([+-]?(?:[0-9]+|[0-9]{1,3}(?:\.[0-9]{3})+))'
                                   || '(?:,[0-9]+)?[\s\v\x85\pZ]*$', 1) AS whole,
           if(whole <> '', coalesce(TRY_CAST(replace(whole, '.', '') AS BIGINT), 0), qty)
               AS local_units
    FROM sales WHERE in_window
)
GROUP BY ALL
