-- Order and ship dates stacked, one row per line and role.
SELECT row_ord, 'order_date' AS role, order_date AS fecha FROM staged
UNION ALL
SELECT row_ord, 'ship_date', ship_date FROM staged
