-- Month name of each order date.
SELECT row_ord, strftime(order_date, '%B') AS mes_nombre FROM staged
