-- Valid delivered lines dated on or before the last loaded order date.
SELECT row_ord, row_id, order_id, order_date, delivered_at,
       CAST(CAST(delivered_at AT TIME ZONE 'UTC' AS DATE) - order_date AS BIGINT) AS days_late
FROM delta_valid
WHERE order_date <= (SELECT max(order_date) FROM staged)
