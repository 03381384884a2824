-- Lines with their order-date key.
SELECT s.row_ord, s.order_id, t.id_tiempo AS id_fecha_orden
FROM staged s LEFT JOIN d_tiempo t ON s.order_date = t.fecha_completa
