-- The d_detalle_orden table.
SELECT * FROM d_detalle_orden
