-- Shipping cost over sales per ship mode and priority.
SELECT modo_envio, prioridad, shipping, sales,
       CASE WHEN sales <> 0 THEN shipping / sales END AS share
FROM (SELECT modo_envio, prioridad, sum(costo_envio) AS shipping, sum(monto_ventas) AS sales
      FROM star GROUP BY ALL)
