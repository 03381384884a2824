-- Parsed order and ship dates.
SELECT row_ord, order_date, ship_date FROM staged
