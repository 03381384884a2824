-- Product ids keyed by first appearance.
SELECT id_producto, producto_ID FROM d_producto
