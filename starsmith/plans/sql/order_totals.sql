-- One row per order id.
SELECT orden_ID, count(*) AS lines, CAST(sum(cantidad) AS BIGINT) AS quantity, sum(monto_ventas) AS sales,
       sum(ganancia) AS profit, min(order_date) AS order_date
FROM star WHERE orden_ID IS NOT NULL GROUP BY orden_ID
