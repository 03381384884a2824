-- Daily sales with a running total per calendar year.
SELECT order_date, day_sales,
       sum(day_sales) OVER (PARTITION BY year(order_date) ORDER BY order_date) AS ytd_sales
FROM (SELECT order_date, coalesce(sum(monto_ventas), 0) AS day_sales
      FROM star WHERE order_date IS NOT NULL GROUP BY order_date)
