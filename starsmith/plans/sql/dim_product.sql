-- The d_producto table.
SELECT * FROM d_producto
