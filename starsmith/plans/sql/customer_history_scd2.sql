-- Versions of (customer_name, segment) per customer over the extract, then the valid delivery.
WITH ev AS (
    SELECT customer_id, customer_name, segment, 0 AS src, CAST(NULL AS TIMESTAMPTZ) AS t, row_ord
    FROM staged WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT customer_id, customer_name, segment, 1, delivered_at, row_ord
    FROM delta_valid WHERE customer_id IS NOT NULL),
fl AS (
    SELECT *, CASE WHEN row_number() OVER w > 1
                    AND lag(customer_name) OVER w IS NOT DISTINCT FROM customer_name
                    AND lag(segment) OVER w IS NOT DISTINCT FROM segment THEN 0 ELSE 1 END AS chg
    FROM ev WINDOW w AS (PARTITION BY customer_id ORDER BY src, t, row_ord)),
vs AS (
    SELECT *, sum(chg) OVER (PARTITION BY customer_id ORDER BY src, t, row_ord
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
    FROM fl)
SELECT customer_id, CAST(version AS BIGINT) AS version,
       max(customer_name) AS customer_name, max(segment) AS segment, count(*) AS events,
       version = max(version) OVER (PARTITION BY customer_id) AS is_current
FROM vs GROUP BY customer_id, version
