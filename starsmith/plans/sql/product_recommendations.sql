-- Up to five products per customer that it has not bought, by the confidence of pairs in orders.
WITH b AS (SELECT DISTINCT order_id, product_id FROM staged WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
owned AS (SELECT DISTINCT customer_id, product_id FROM staged WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
rule AS (
    SELECT x.product_id AS a, y.product_id AS b, count(*) / (SELECT count(*) FROM b z WHERE z.product_id = x.product_id) AS score
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id
    GROUP BY 1, 2 HAVING count(*) >= 3),
scored AS (
    SELECT customer_id, rule.b AS product_id, max(score) AS score FROM owned JOIN rule ON owned.product_id = rule.a
    WHERE (customer_id, rule.b) NOT IN (SELECT (customer_id, product_id) FROM owned) GROUP BY 1, 2)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS position, product_id, score
FROM scored QUALIFY position <= 5
