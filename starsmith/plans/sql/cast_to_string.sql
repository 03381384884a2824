-- Postal codes as text.
SELECT row_ord, CAST(postal_code AS VARCHAR) AS codigo_postal FROM staged
