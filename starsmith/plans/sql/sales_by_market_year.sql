-- Sales, profit, distinct orders and customers per market and order year.
SELECT mercado, year(order_date) AS anio, sum(monto_ventas) AS sales, sum(ganancia) AS profit,
       count(DISTINCT orden_ID) AS orders, count(DISTINCT cliente_ID) AS customers
FROM star GROUP BY ALL
