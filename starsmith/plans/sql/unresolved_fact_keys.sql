-- Null foreign keys per fact key column.
SELECT key_column, null_keys, rows FROM (
    SELECT 1 AS o, 'id_fecha_orden' AS key_column, count(*) - count(id_fecha_orden) AS null_keys, count(*) AS rows FROM h_ventas
    UNION ALL SELECT 2, 'id_fecha_envio', count(*) - count(id_fecha_envio), count(*) FROM h_ventas
    UNION ALL SELECT 3, 'id_producto', count(*) - count(id_producto), count(*) FROM h_ventas
    UNION ALL SELECT 4, 'id_cliente', count(*) - count(id_cliente), count(*) FROM h_ventas
    UNION ALL SELECT 5, 'id_detalle_orden', count(*) - count(id_detalle_orden), count(*) FROM h_ventas
    UNION ALL SELECT 6, 'id_ubicGeografica', count(*) - count(id_ubicGeografica), count(*) FROM h_ventas)
ORDER BY o
