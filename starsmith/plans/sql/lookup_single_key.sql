-- Product and customer keys of every line.
SELECT row_ord, id_producto, id_cliente FROM (
    SELECT s.row_ord, p.id_producto, c.id_cliente FROM staged s
    LEFT JOIN d_producto p ON s.product_id IS NOT DISTINCT FROM p.producto_ID
    LEFT JOIN d_cliente c ON s.customer_id IS NOT DISTINCT FROM c.cliente_ID)
