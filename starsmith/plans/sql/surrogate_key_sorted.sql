-- Observed dates keyed in date order.
SELECT id_tiempo, fecha_completa FROM d_tiempo
