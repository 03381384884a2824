-- Mean days between a customer's distinct order dates.
SELECT cliente_ID, count(DISTINCT order_date) AS order_days,
       (max(order_date) - min(order_date)) / (count(DISTINCT order_date) - 1) AS avg_gap_days
FROM star WHERE cliente_ID IS NOT NULL AND order_date IS NOT NULL
GROUP BY cliente_ID HAVING count(DISTINCT order_date) >= 2
