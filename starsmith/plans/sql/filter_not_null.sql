-- Order and ship dates stacked, nulls removed.
SELECT row_ord, 'order_date' AS role, order_date AS fecha FROM staged WHERE order_date IS NOT NULL
UNION ALL
SELECT row_ord, 'ship_date', ship_date FROM staged WHERE ship_date IS NOT NULL
