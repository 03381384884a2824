-- Top customers by sales up to the first reaching 80% of all sales.
WITH s AS (SELECT cliente_ID, sum(monto_ventas) AS sales FROM star GROUP BY cliente_ID HAVING sum(monto_ventas) > 0),
     r AS (SELECT row_number() OVER (ORDER BY sales DESC, cliente_ID ASC NULLS LAST) AS rank, cliente_ID, sales,
                  sum(sales) OVER (ORDER BY sales DESC, cliente_ID ASC NULLS LAST
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / (SELECT sum(sales) FROM s) AS cum_share
           FROM s)
SELECT rank, cliente_ID, sales, cum_share FROM r
WHERE rank <= (SELECT min(rank) FROM r WHERE cum_share >= 0.8)
