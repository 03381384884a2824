-- Product ids with more than one distinct (name, category, sub-category).
SELECT product_id, count(*) AS variants, sum(n) AS rows, first(product_name ORDER BY f) AS first_name
FROM (SELECT product_id, product_name, category, sub_category, count(*) AS n, min(row_ord) AS f
      FROM staged WHERE product_id IS NOT NULL GROUP BY ALL)
GROUP BY product_id HAVING count(*) > 1
