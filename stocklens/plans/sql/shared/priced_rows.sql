-- The window's sales with their amount, which is null without a valid price.
priced AS (
    SELECT *, qty * TRY_CAST(
               regexp_extract(unit_price,
                              '^[\s\v\x85\pZ]*([0-9]{1,9}(?:\.[0-9]{1,2})?)[\s\v\x85\pZ]*$', 1)
               AS DECIMAL(11, 2)) AS amount
    FROM sales WHERE in_window
)
