-- Sales for every grouping of segment and category.
SELECT grouping(segmento) = 0 AS by_segment, grouping(categoria) = 0 AS by_category,
       segmento, categoria, sum(monto_ventas) AS sales, sum(ganancia) AS profit, count(*) AS lines
FROM star GROUP BY CUBE (segmento, categoria)
