-- The d_cliente table.
SELECT * FROM d_cliente
