-- Share of customers still waiting to order again, by days waited and segment.
WITH days AS (
    SELECT DISTINCT cliente_ID, segmento, order_date FROM star
    WHERE cliente_ID IS NOT NULL AND order_date IS NOT NULL),
waits AS (
    SELECT segmento, lead(order_date) OVER w IS NOT NULL AS ended,
           coalesce(lead(order_date) OVER w, (SELECT max(order_date) FROM days)) - order_date AS days
    FROM days WINDOW w AS (PARTITION BY cliente_ID ORDER BY order_date)),
lengths AS (
    SELECT segmento, days, count(*) AS waits, count(*) FILTER (WHERE ended) AS repurchased FROM waits GROUP BY ALL),
risks AS (
    SELECT segmento, days, repurchased, sum(waits) OVER (PARTITION BY segmento ORDER BY days DESC) AS at_risk FROM lengths)
SELECT segmento, days, CAST(at_risk AS BIGINT) AS at_risk, repurchased,
       product(1 - repurchased / at_risk) OVER (PARTITION BY segmento ORDER BY days) AS still_waiting
FROM risks WHERE repurchased > 0
