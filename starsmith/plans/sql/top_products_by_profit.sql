-- The ten most profitable products per category.
SELECT categoria, rank, producto_ID, profit FROM (
    SELECT categoria, producto_ID, profit,
           row_number() OVER (PARTITION BY categoria ORDER BY profit DESC, producto_ID ASC NULLS LAST) AS rank
    FROM (SELECT categoria, producto_ID, sum(ganancia) AS profit FROM star GROUP BY ALL)
    WHERE profit IS NOT NULL)
WHERE rank <= 10
