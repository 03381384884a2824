-- Product columns of every staged line.
SELECT row_ord, product_id, product_name, category, sub_category FROM staged
