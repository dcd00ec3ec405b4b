-- uses: table_rows typed_rows
-- DuckDB counts edits in bytes, so each pair is first respelled with one byte per character.
-- That holds for up to 127 distinct characters in a pair.
WITH pairs AS MATERIALIZED (
    SELECT a.product_code AS code_a, b.product_code AS code_b,
           string_split(a.name, '') AS x, string_split(b.name, '') AS y
    FROM first_stock AS a JOIN first_stock AS b ON a.product_code < b.product_code
    WHERE CASE WHEN abs(length(a.name) - length(b.name)) <= 2
               THEN levenshtein(a.name, b.name) <= 8 END
)
SELECT code_a, code_b,
       levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN x], ''),
                   array_to_string([chr(list_position(alphabet, c)) FOR c IN y], ''))::INT AS distance
FROM (SELECT *, list_distinct(x || y) AS alphabet FROM pairs)
WHERE distance <= 2
