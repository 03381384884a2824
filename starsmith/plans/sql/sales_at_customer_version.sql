-- Delivered lines with the customer version valid on their order date.
WITH states AS (
    SELECT customer_id, order_date, customer_name, segment FROM staged
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, order_date ORDER BY row_ord DESC) = 1),
changes AS (
    SELECT *, row_number() OVER w = 1 OR customer_name IS DISTINCT FROM lag(customer_name) OVER w
              OR segment IS DISTINCT FROM lag(segment) OVER w AS starts
    FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)),
versions AS (
    SELECT customer_id, customer_name, segment, order_date AS valid_from,
           row_number() OVER w AS version, lead(order_date) OVER w AS valid_until
    FROM changes WHERE starts WINDOW w AS (PARTITION BY customer_id ORDER BY order_date))
SELECT d.row_ord, d.customer_id, d.order_date, d.sales, v.version, v.valid_from, v.customer_name, v.segment
FROM delta_valid d LEFT JOIN versions v
  ON d.customer_id = v.customer_id AND d.order_date >= v.valid_from
 AND (v.valid_until IS NULL OR d.order_date < v.valid_until)
