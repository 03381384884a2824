-- The h_ventas table.
SELECT * FROM h_ventas
