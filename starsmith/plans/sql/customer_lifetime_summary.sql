-- Lifetime totals per customer id (null is one customer).
SELECT cliente_ID, count(DISTINCT orden_ID) AS orders, count(*) AS lines, sum(monto_ventas) AS sales,
       sum(ganancia) AS profit, min(order_date) AS first_order, max(order_date) AS last_order
FROM star GROUP BY cliente_ID
