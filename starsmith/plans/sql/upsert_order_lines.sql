-- One row per row_id: the latest valid delivered line, else the first extract line.
SELECT row_id, origin, row_ord, delivered_at, order_id, order_date, ship_date, ship_mode, customer_id,
       customer_name, segment, city, state, country, postal_code, market, region, product_id, category,
       sub_category, product_name, sales, quantity, discount, profit, shipping_cost, order_priority
FROM (SELECT 0 AS prio, -row_ord AS k, 'base' AS origin, CAST(NULL AS TIMESTAMPTZ) AS delivered_at,
             * EXCLUDE (delivered_at)
      FROM (SELECT *, CAST(NULL AS TIMESTAMPTZ) AS delivered_at FROM staged) WHERE row_id IS NOT NULL
      UNION ALL BY NAME
      SELECT 1 AS prio, row_ord AS k, 'delta' AS origin, delivered_at, * EXCLUDE (delivered_at)
      FROM delta_valid WHERE row_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY prio DESC, delivered_at DESC NULLS LAST, k DESC) = 1
