-- Rows read and stored per table for a full load.
SELECT t.table_name, (SELECT count(*) FROM order_lines) AS rows_in, t.rows_out
FROM (SELECT 'd_producto' AS table_name, (SELECT count(*) FROM d_producto) AS rows_out
      UNION ALL SELECT 'd_cliente', (SELECT count(*) FROM d_cliente)
      UNION ALL SELECT 'd_ubic_geo', (SELECT count(*) FROM d_ubic_geo)
      UNION ALL SELECT 'd_detalle_orden', (SELECT count(*) FROM d_detalle_orden)
      UNION ALL SELECT 'd_tiempo', (SELECT count(*) FROM d_tiempo)
      UNION ALL SELECT 'h_ventas', (SELECT count(*) FROM h_ventas)) t
