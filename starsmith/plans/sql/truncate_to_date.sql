-- Order dates as timestamps and as dates.
SELECT row_ord, CAST(order_date AS TIMESTAMP) AS order_ts, order_date FROM staged
