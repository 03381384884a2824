-- The d_ubic_geo table.
SELECT * FROM d_ubic_geo
