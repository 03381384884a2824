-- The six star tables and the wide star view, as CTEs over `staged`.
d_producto AS (
    SELECT row_number() OVER (ORDER BY first_ord) AS id_producto,
           producto_ID, nombre, categoria, subcategoria
    FROM (SELECT product_id AS producto_ID, product_name AS nombre, category AS categoria,
                 sub_category AS subcategoria, row_ord AS first_ord
          FROM staged
          QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_ord) = 1)
),
d_cliente AS (
    SELECT row_number() OVER (ORDER BY first_ord) AS id_cliente, cliente_ID, nombre, segmento
    FROM (SELECT customer_id AS cliente_ID, customer_name AS nombre, segment AS segmento,
                 row_ord AS first_ord
          FROM staged
          QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_ord) = 1)
),
d_ubic_geo AS (
    SELECT row_number() OVER (ORDER BY first_ord) AS id_ubicGeografica,
           region, pais, estado, ciudad, mercado, codigo_postal
    FROM (SELECT region, country AS pais, state AS estado, city AS ciudad, market AS mercado,
                 coalesce(postal_code, 'N/A') AS codigo_postal, min(row_ord) AS first_ord
          FROM staged
          GROUP BY region, country, state, city, market, coalesce(postal_code, 'N/A'))
),
d_detalle_orden AS (
    SELECT row_number() OVER (ORDER BY first_ord) AS id_detalle_orden, modo_envio, prioridad
    FROM (SELECT ship_mode AS modo_envio, order_priority AS prioridad, min(row_ord) AS first_ord
          FROM staged
          GROUP BY ship_mode, order_priority)
),
d_tiempo AS (
    SELECT row_number() OVER (ORDER BY d) AS id_tiempo, d AS fecha_completa,
           year(d) AS anio, month(d) AS mes, day(d) AS dia, strftime(d, '%B') AS mes_nombre
    FROM (SELECT DISTINCT d
          FROM (SELECT order_date AS d FROM staged UNION ALL SELECT ship_date AS d FROM staged)
          WHERE d IS NOT NULL)
),
h_ventas AS (
    SELECT o.id_tiempo AS id_fecha_orden, e.id_tiempo AS id_fecha_envio, p.id_producto,
           c.id_cliente, x.id_detalle_orden, g.id_ubicGeografica, s.order_id AS orden_ID,
           s.sales AS monto_ventas, s.quantity AS cantidad, s.discount AS descuento,
           s.profit AS ganancia, s.shipping_cost AS costo_envio
    FROM staged s
    LEFT JOIN d_producto p ON s.product_id IS NOT DISTINCT FROM p.producto_ID
    LEFT JOIN d_cliente c ON s.customer_id IS NOT DISTINCT FROM c.cliente_ID
    LEFT JOIN d_detalle_orden x
           ON s.ship_mode IS NOT DISTINCT FROM x.modo_envio
          AND s.order_priority IS NOT DISTINCT FROM x.prioridad
    LEFT JOIN d_ubic_geo g
           ON s.region IS NOT DISTINCT FROM g.region AND s.country IS NOT DISTINCT FROM g.pais
          AND s.state IS NOT DISTINCT FROM g.estado AND s.city IS NOT DISTINCT FROM g.ciudad
          AND s.market IS NOT DISTINCT FROM g.mercado
          AND coalesce(s.postal_code, 'N/A') = g.codigo_postal
    LEFT JOIN d_tiempo o ON s.order_date = o.fecha_completa
    LEFT JOIN d_tiempo e ON s.ship_date = e.fecha_completa
),
star AS (
    SELECT o.fecha_completa AS order_date, e.fecha_completa AS ship_date,
           p.producto_ID, p.nombre AS producto_nombre, p.categoria, p.subcategoria,
           c.cliente_ID, c.nombre AS cliente_nombre, c.segmento,
           g.region, g.pais, g.estado, g.ciudad, g.mercado, g.codigo_postal,
           x.modo_envio, x.prioridad,
           f.orden_ID, f.monto_ventas, f.cantidad, f.descuento, f.ganancia, f.costo_envio
    FROM h_ventas f
    LEFT JOIN d_tiempo o ON f.id_fecha_orden = o.id_tiempo
    LEFT JOIN d_tiempo e ON f.id_fecha_envio = e.id_tiempo
    LEFT JOIN d_producto p ON f.id_producto = p.id_producto
    LEFT JOIN d_cliente c ON f.id_cliente = c.id_cliente
    LEFT JOIN d_ubic_geo g ON f.id_ubicGeografica = g.id_ubicGeografica
    LEFT JOIN d_detalle_orden x ON f.id_detalle_orden = x.id_detalle_orden
)
