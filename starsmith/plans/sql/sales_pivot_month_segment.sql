-- Monthly sales in one column per customer segment.
SELECT year(order_date) AS anio, month(order_date) AS mes,
       coalesce(sum(monto_ventas) FILTER (WHERE segmento = 'Consumer'), 0) AS consumer,
       coalesce(sum(monto_ventas) FILTER (WHERE segmento = 'Corporate'), 0) AS corporate,
       coalesce(sum(monto_ventas) FILTER (WHERE segmento = 'Home Office'), 0) AS home_office,
       coalesce(sum(monto_ventas) FILTER (WHERE segmento IS NULL OR segmento NOT IN ('Consumer', 'Corporate', 'Home Office')), 0) AS other
FROM star WHERE order_date IS NOT NULL GROUP BY ALL
