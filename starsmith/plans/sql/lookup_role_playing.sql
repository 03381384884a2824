-- Order-date and ship-date keys of every line.
SELECT s.row_ord, o.id_tiempo AS id_fecha_orden, e.id_tiempo AS id_fecha_envio
FROM staged s
LEFT JOIN d_tiempo o ON s.order_date = o.fecha_completa
LEFT JOIN d_tiempo e ON s.ship_date = e.fecha_completa
