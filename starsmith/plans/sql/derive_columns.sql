-- Postal code with 'N/A', order date, order year.
SELECT row_ord, coalesce(postal_code, 'N/A') AS codigo_postal, order_date AS fecha, year(order_date) AS anio
FROM staged
