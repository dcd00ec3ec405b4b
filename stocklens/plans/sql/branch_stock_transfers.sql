-- uses: file_rows typed_rows sound_folders
WITH branches AS (
    SELECT folder, product_code,
           sum(if(source = 'sales' AND in_window, qty, 0)) AS total,
           coalesce(first(qty ORDER BY src_order) FILTER (source = 'stock'), 0) AS available,
           total - available - count(*) FILTER (source = 'orders' AND is_open AND in_transit) AS need,
           available - greatest(total, 0) AS spare
    FROM coded SEMI JOIN sound_folders USING (folder) GROUP BY folder, product_code
),
takers AS (
    SELECT product_code, folder AS to_folder, need,
           sum(need) OVER (PARTITION BY product_code ORDER BY need DESC, folder) AS taken
    FROM branches WHERE need > 0
),
givers AS (
    SELECT product_code, folder AS from_folder, spare,
           sum(spare) OVER (PARTITION BY product_code ORDER BY spare DESC, folder) AS given
    FROM branches WHERE spare > 0
),
moves AS (
    SELECT product_code, to_folder, from_folder,
           least(taken, given) - greatest(taken - need, given - spare) AS moved
    FROM takers JOIN givers USING (product_code) WHERE moved > 0
)
SELECT product_code, to_folder, from_folder, moved::BIGINT AS qty FROM moves
UNION ALL
SELECT product_code, to_folder, NULL, (need - coalesce(sum(moved), 0))::BIGINT AS qty
FROM takers LEFT JOIN moves USING (product_code, to_folder)
GROUP BY product_code, to_folder, need HAVING qty > 0
