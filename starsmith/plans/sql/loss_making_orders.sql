-- Orders whose profit adds up below zero.
SELECT orden_ID, count(*) AS lines, sum(monto_ventas) AS sales, sum(ganancia) AS profit
FROM star WHERE orden_ID IS NOT NULL GROUP BY orden_ID HAVING sum(ganancia) < 0
