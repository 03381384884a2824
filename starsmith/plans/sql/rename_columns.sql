-- Product columns under the warehouse's names.
SELECT row_ord, product_id AS producto_ID, product_name AS nombre, category AS categoria,
       sub_category AS subcategoria
FROM staged
