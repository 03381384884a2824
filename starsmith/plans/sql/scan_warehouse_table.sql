-- Key columns of the product dimension.
SELECT id_producto, producto_ID FROM d_producto
