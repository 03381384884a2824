-- Lines, sales, profit and quantity per order year, month and category.
SELECT year(order_date) AS anio, month(order_date) AS mes, categoria, count(*) AS lines,
       sum(monto_ventas) AS sales, sum(ganancia) AS profit, CAST(sum(cantidad) AS BIGINT) AS quantity
FROM star GROUP BY ALL
