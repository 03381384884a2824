-- Lines, sales, profit and loss-making lines per discount level.
SELECT descuento, count(*) AS lines, sum(monto_ventas) AS sales, sum(ganancia) AS profit,
       count(*) FILTER (WHERE ganancia < 0) AS loss_lines,
       count(*) FILTER (WHERE ganancia < 0) / count(*) AS loss_share
FROM star GROUP BY descuento
