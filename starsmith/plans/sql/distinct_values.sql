-- Distinct non-null order and ship dates.
SELECT DISTINCT d AS fecha_completa
FROM (SELECT order_date AS d FROM staged UNION ALL SELECT ship_date FROM staged)
WHERE d IS NOT NULL
