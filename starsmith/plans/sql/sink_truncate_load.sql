-- The product dimension after a replacing load.
SELECT * FROM d_producto
