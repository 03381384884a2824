-- Groups of extract lines equal on all 24 source fields.
SELECT min(row_ord) AS first_row_ord, max(row_ord) AS last_row_ord, count(*) AS copies
FROM order_lines
GROUP BY row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, city, state, country, postal_code, market, region, product_id, category, sub_category, product_name, sales, quantity, discount, profit, shipping_cost, order_priority
HAVING count(*) >= 2
