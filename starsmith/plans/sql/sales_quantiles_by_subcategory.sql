-- Nearest-rank quartiles and 95th percentile of line sales per sub-category.
WITH v AS (SELECT subcategoria, monto_ventas AS v,
                  row_number() OVER (PARTITION BY subcategoria ORDER BY monto_ventas) AS pos,
                  count(*) OVER (PARTITION BY subcategoria) AS n
           FROM star WHERE monto_ventas IS NOT NULL)
SELECT subcategoria, any_value(n) AS n,
       min(v) FILTER (WHERE pos >= (n * 25 + 99) // 100) AS p25,
       min(v) FILTER (WHERE pos >= (n * 50 + 99) // 100) AS p50,
       min(v) FILTER (WHERE pos >= (n * 75 + 99) // 100) AS p75,
       min(v) FILTER (WHERE pos >= (n * 95 + 99) // 100) AS p95
FROM v GROUP BY subcategoria
