-- One row per product id from its first line.
SELECT product_id AS producto_ID, row_ord AS first_row_ord, product_name AS nombre, category AS categoria,
       sub_category AS subcategoria
FROM staged
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_ord) = 1
