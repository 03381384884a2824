-- Stored products plus the delivery's new ones, keyed after them by earliest delivered line.
WITH fresh AS (
    SELECT product_id, product_name, category, sub_category, delivered_at, row_ord
    FROM delta_valid
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY delivered_at, row_ord) = 1)
SELECT * FROM d_producto
UNION ALL
SELECT (SELECT max(id_producto) FROM d_producto) + row_number() OVER (ORDER BY delivered_at, row_ord),
       product_id, product_name, category, sub_category
FROM fresh f
WHERE NOT EXISTS (SELECT 1 FROM d_producto p WHERE p.producto_ID IS NOT DISTINCT FROM f.product_id)
