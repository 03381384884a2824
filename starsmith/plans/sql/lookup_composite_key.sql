-- Location and ship/priority keys of every line.
SELECT s.row_ord, g.id_ubicGeografica, x.id_detalle_orden
FROM staged s
LEFT JOIN d_ubic_geo g
       ON s.region IS NOT DISTINCT FROM g.region AND s.country IS NOT DISTINCT FROM g.pais
      AND s.state IS NOT DISTINCT FROM g.estado AND s.city IS NOT DISTINCT FROM g.ciudad
      AND s.market IS NOT DISTINCT FROM g.mercado AND coalesce(s.postal_code, 'N/A') = g.codigo_postal
LEFT JOIN d_detalle_orden x
       ON s.ship_mode IS NOT DISTINCT FROM x.modo_envio AND s.order_priority IS NOT DISTINCT FROM x.prioridad
