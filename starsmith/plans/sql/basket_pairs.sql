-- Product pairs appearing together in at least three orders.
WITH b AS (SELECT DISTINCT orden_ID, producto_ID FROM star WHERE orden_ID IS NOT NULL AND producto_ID IS NOT NULL)
SELECT x.producto_ID AS item_a, y.producto_ID AS item_b, count(*) AS orders
FROM b x JOIN b y ON x.orden_ID = y.orden_ID AND x.producto_ID < y.producto_ID
GROUP BY 1, 2 HAVING count(*) >= 3
