-- Fact rows of the valid delivery against dimensions extended with new members.
WITH
np AS (SELECT (SELECT max(id_producto) FROM d_producto) + row_number() OVER (ORDER BY delivered_at, row_ord) AS id_producto,
              product_id AS producto_ID
       FROM (SELECT product_id, delivered_at, row_ord FROM delta_valid
             QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY delivered_at, row_ord) = 1) f
       WHERE NOT EXISTS (SELECT 1 FROM d_producto p WHERE p.producto_ID IS NOT DISTINCT FROM f.product_id)),
xp AS (SELECT id_producto, producto_ID FROM d_producto UNION ALL SELECT * FROM np),
nc AS (SELECT (SELECT max(id_cliente) FROM d_cliente) + row_number() OVER (ORDER BY delivered_at, row_ord) AS id_cliente,
              customer_id AS cliente_ID
       FROM (SELECT customer_id, delivered_at, row_ord FROM delta_valid
             QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY delivered_at, row_ord) = 1) f
       WHERE NOT EXISTS (SELECT 1 FROM d_cliente c WHERE c.cliente_ID IS NOT DISTINCT FROM f.customer_id)),
xc AS (SELECT id_cliente, cliente_ID FROM d_cliente UNION ALL SELECT * FROM nc),
ng AS (SELECT (SELECT max(id_ubicGeografica) FROM d_ubic_geo) + row_number() OVER (ORDER BY delivered_at, row_ord) AS id_ubicGeografica,
              region, pais, estado, ciudad, mercado, codigo_postal
       FROM (SELECT region, country AS pais, state AS estado, city AS ciudad, market AS mercado,
                    coalesce(postal_code, 'N/A') AS codigo_postal, delivered_at, row_ord FROM delta_valid
             QUALIFY row_number() OVER (PARTITION BY region, country, state, city, market, coalesce(postal_code, 'N/A')
                                        ORDER BY delivered_at, row_ord) = 1) f
       WHERE NOT EXISTS (SELECT 1 FROM d_ubic_geo g
                         WHERE g.region IS NOT DISTINCT FROM f.region AND g.pais IS NOT DISTINCT FROM f.pais
                           AND g.estado IS NOT DISTINCT FROM f.estado AND g.ciudad IS NOT DISTINCT FROM f.ciudad
                           AND g.mercado IS NOT DISTINCT FROM f.mercado AND g.codigo_postal = f.codigo_postal)),
xg AS (SELECT * FROM d_ubic_geo UNION ALL SELECT * FROM ng),
nx AS (SELECT (SELECT max(id_detalle_orden) FROM d_detalle_orden) + row_number() OVER (ORDER BY delivered_at, row_ord) AS id_detalle_orden,
              ship_mode AS modo_envio, order_priority AS prioridad
       FROM (SELECT ship_mode, order_priority, delivered_at, row_ord FROM delta_valid
             QUALIFY row_number() OVER (PARTITION BY ship_mode, order_priority ORDER BY delivered_at, row_ord) = 1) f
       WHERE NOT EXISTS (SELECT 1 FROM d_detalle_orden x WHERE x.modo_envio IS NOT DISTINCT FROM f.ship_mode
                                                           AND x.prioridad IS NOT DISTINCT FROM f.order_priority)),
xx AS (SELECT * FROM d_detalle_orden UNION ALL SELECT * FROM nx),
nt AS (SELECT (SELECT max(id_tiempo) FROM d_tiempo) + row_number() OVER (ORDER BY d) AS id_tiempo, d AS fecha_completa
       FROM (SELECT DISTINCT d FROM (SELECT order_date AS d FROM delta_valid UNION ALL SELECT ship_date FROM delta_valid)
             WHERE d IS NOT NULL AND d NOT IN (SELECT fecha_completa FROM d_tiempo))),
xt AS (SELECT id_tiempo, fecha_completa FROM d_tiempo UNION ALL SELECT * FROM nt)
SELECT o.id_tiempo AS id_fecha_orden, e.id_tiempo AS id_fecha_envio, p.id_producto, c.id_cliente,
       x.id_detalle_orden, g.id_ubicGeografica, s.order_id AS orden_ID, s.sales AS monto_ventas,
       s.quantity AS cantidad, s.discount AS descuento, s.profit AS ganancia, s.shipping_cost AS costo_envio,
       s.row_id, s.delivered_at
FROM delta_valid s
LEFT JOIN xp p ON s.product_id IS NOT DISTINCT FROM p.producto_ID
LEFT JOIN xc c ON s.customer_id IS NOT DISTINCT FROM c.cliente_ID
LEFT JOIN xx x ON s.ship_mode IS NOT DISTINCT FROM x.modo_envio AND s.order_priority IS NOT DISTINCT FROM x.prioridad
LEFT JOIN xg g ON s.region IS NOT DISTINCT FROM g.region AND s.country IS NOT DISTINCT FROM g.pais
              AND s.state IS NOT DISTINCT FROM g.estado AND s.city IS NOT DISTINCT FROM g.ciudad
              AND s.market IS NOT DISTINCT FROM g.mercado AND coalesce(s.postal_code, 'N/A') = g.codigo_postal
LEFT JOIN xt o ON s.order_date = o.fecha_completa
LEFT JOIN xt e ON s.ship_date = e.fecha_completa
