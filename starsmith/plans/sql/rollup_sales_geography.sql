-- Sales along market > country > state with subtotals and a grand total.
SELECT CAST(3 - (grouping(mercado) + grouping(pais) + grouping(estado)) AS BIGINT) AS level,
       mercado, pais, estado, sum(monto_ventas) AS sales, count(*) AS lines
FROM star GROUP BY ROLLUP (mercado, pais, estado)
