-- Valid delivered lines per order date.
SELECT order_date, count(*) AS lines, count(DISTINCT order_id) AS orders, sum(sales) AS sales
FROM delta_valid GROUP BY order_date
