-- Seven-day trailing average of daily sales, missing days as zero.
WITH d AS (SELECT order_date, coalesce(sum(monto_ventas), 0) AS s
           FROM star WHERE order_date IS NOT NULL GROUP BY order_date)
SELECT a.order_date, sum(b.s) / 7 AS avg_7d
FROM d a JOIN d b ON b.order_date BETWEEN a.order_date - 6 AND a.order_date
GROUP BY a.order_date
