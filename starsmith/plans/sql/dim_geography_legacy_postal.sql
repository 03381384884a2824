-- Locations with postal codes printed as floats ('2134.0') and missing ones as 'nan'.
SELECT row_number() OVER (ORDER BY first_ord) AS id_ubicGeografica,
       region, pais, estado, ciudad, mercado, codigo_postal
FROM (SELECT region, country AS pais, state AS estado, city AS ciudad, market AS mercado,
             CASE WHEN postal_code IS NULL THEN 'nan'
                  ELSE coalesce(CAST(TRY_CAST(postal_code AS DOUBLE) AS VARCHAR), postal_code) END
                 AS codigo_postal,
             min(row_ord) AS first_ord
      FROM staged
      GROUP BY ALL)
