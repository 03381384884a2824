-- Days from order to shipment per ship mode.
SELECT modo_envio, count(*) AS lines, avg(d) AS avg_days, CAST(min(d) AS BIGINT) AS min_days,
       CAST(max(d) AS BIGINT) AS max_days, count(*) FILTER (WHERE d = 0) AS same_day
FROM (SELECT modo_envio, ship_date - order_date AS d FROM star
      WHERE order_date IS NOT NULL AND ship_date IS NOT NULL)
GROUP BY modo_envio
