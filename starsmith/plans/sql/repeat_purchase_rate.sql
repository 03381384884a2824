-- Customers with two or more orders, per segment.
SELECT segmento, count(*) AS customers, count(*) FILTER (WHERE o >= 2) AS repeat_customers,
       count(*) FILTER (WHERE o >= 2) / count(*) AS rate
FROM (SELECT cliente_ID, any_value(segmento) AS segmento, count(DISTINCT orden_ID) AS o
      FROM star WHERE cliente_ID IS NOT NULL GROUP BY cliente_ID)
GROUP BY segmento
