-- Distinct locations with their first line.
SELECT region, country AS pais, state AS estado, city AS ciudad, market AS mercado,
       coalesce(postal_code, 'N/A') AS codigo_postal, min(row_ord) AS first_row_ord
FROM staged GROUP BY ALL
