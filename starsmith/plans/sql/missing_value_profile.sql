-- Rows per source column and kind of missing value (real null or token).
SELECT column_name, v AS token, count(*) AS rows
FROM (FROM (SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, city, state, country, postal_code, market, region, product_id, category, sub_category, product_name, sales, quantity, discount, profit, shipping_cost, order_priority FROM order_lines)
      UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
WHERE v IS NULL OR v IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
GROUP BY column_name, v
