-- The folders whose exports are enough for a report.
sound_folders AS (
    (SELECT folder FROM sales
     INTERSECT SELECT folder FROM invoiced WHERE brand IS NOT NULL
     INTERSECT SELECT folder FROM stock WHERE brand IS NOT NULL)
    EXCEPT SELECT folder FROM typed WHERE missing_columns IS NOT NULL
)
