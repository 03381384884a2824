-- Recency, frequency and monetary quintile scores per customer.
WITH d AS (SELECT * FROM star WHERE cliente_ID IS NOT NULL AND order_date IS NOT NULL),
     c AS (SELECT cliente_ID, CAST((SELECT max(order_date) FROM d) + 1 - max(order_date) AS BIGINT) AS recency_days,
                  count(DISTINCT orden_ID) AS frequency, coalesce(sum(monto_ventas), 0) AS monetary
           FROM d GROUP BY cliente_ID),
     n AS (SELECT count(*) AS n FROM c)
SELECT cliente_ID, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC, cliente_ID) - 1) / (SELECT n FROM n)) AS BIGINT) AS r_score,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency, cliente_ID) - 1) / (SELECT n FROM n)) AS BIGINT) AS f_score,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY monetary, cliente_ID) - 1) / (SELECT n FROM n)) AS BIGINT) AS m_score
FROM c
