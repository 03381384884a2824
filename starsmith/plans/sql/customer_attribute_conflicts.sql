-- Customer ids with more than one distinct (name, segment).
SELECT customer_id, count(*) AS variants, sum(n) AS rows,
       first(customer_name ORDER BY f) AS first_name, first(segment ORDER BY f) AS first_segment
FROM (SELECT customer_id, customer_name, segment, count(*) AS n, min(row_ord) AS f
      FROM staged WHERE customer_id IS NOT NULL GROUP BY ALL)
GROUP BY customer_id HAVING count(*) > 1
