-- Postal codes with 'N/A' for missing.
SELECT row_ord, coalesce(postal_code, 'N/A') AS codigo_postal FROM staged
