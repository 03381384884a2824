-- Stored customers plus the delivery's new ones, keyed after them by earliest delivered line.
WITH fresh AS (
    SELECT customer_id, customer_name, segment, delivered_at, row_ord
    FROM delta_valid
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY delivered_at, row_ord) = 1)
SELECT * FROM d_cliente
UNION ALL
SELECT (SELECT max(id_cliente) FROM d_cliente) + row_number() OVER (ORDER BY delivered_at, row_ord),
       customer_id, customer_name, segment
FROM fresh f
WHERE NOT EXISTS (SELECT 1 FROM d_cliente c WHERE c.cliente_ID IS NOT DISTINCT FROM f.customer_id)
