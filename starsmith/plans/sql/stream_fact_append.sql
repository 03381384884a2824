-- Fact rows of valid delivered lines with keys of the dimensions built from the extract.
SELECT o.id_tiempo AS id_fecha_orden, e.id_tiempo AS id_fecha_envio, p.id_producto, c.id_cliente,
       x.id_detalle_orden, g.id_ubicGeografica, s.order_id AS orden_ID, s.sales AS monto_ventas,
       s.quantity AS cantidad, s.discount AS descuento, s.profit AS ganancia, s.shipping_cost AS costo_envio,
       s.row_id, s.delivered_at
FROM delta_valid s
LEFT JOIN d_producto p ON s.product_id IS NOT DISTINCT FROM p.producto_ID
LEFT JOIN d_cliente c ON s.customer_id IS NOT DISTINCT FROM c.cliente_ID
LEFT JOIN d_detalle_orden x ON s.ship_mode IS NOT DISTINCT FROM x.modo_envio AND s.order_priority IS NOT DISTINCT FROM x.prioridad
LEFT JOIN d_ubic_geo g ON s.region IS NOT DISTINCT FROM g.region AND s.country IS NOT DISTINCT FROM g.pais
              AND s.state IS NOT DISTINCT FROM g.estado AND s.city IS NOT DISTINCT FROM g.ciudad
              AND s.market IS NOT DISTINCT FROM g.mercado AND coalesce(s.postal_code, 'N/A') = g.codigo_postal
LEFT JOIN d_tiempo o ON s.order_date = o.fecha_completa
LEFT JOIN d_tiempo e ON s.ship_date = e.fecha_completa
