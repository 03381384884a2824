-- Fact rows per order year and month (null year and month for a missing order date).
SELECT d.anio, d.mes, count(*) AS rows
FROM h_ventas f LEFT JOIN d_tiempo d ON f.id_fecha_orden = d.id_tiempo
GROUP BY d.anio, d.mes
