-- Yearly sales per market against the previous calendar year.
WITH y AS (SELECT mercado, year(order_date) AS anio, sum(monto_ventas) AS sales
           FROM star WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT a.mercado, a.anio, a.sales, b.sales AS prev_sales,
       CASE WHEN b.sales <> 0 THEN a.sales / b.sales - 1 END AS growth
FROM y a LEFT JOIN y b ON a.mercado IS NOT DISTINCT FROM b.mercado AND b.anio = a.anio - 1
