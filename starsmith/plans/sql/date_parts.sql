-- Year, month and day of each order date.
SELECT row_ord, year(order_date) AS anio, month(order_date) AS mes, day(order_date) AS dia FROM staged
