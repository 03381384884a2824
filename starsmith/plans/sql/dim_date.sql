-- The d_tiempo table.
SELECT * FROM d_tiempo
