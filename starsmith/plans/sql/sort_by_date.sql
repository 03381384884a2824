-- Observed dates in order with their position.
SELECT id_tiempo AS position, fecha_completa FROM d_tiempo ORDER BY position
