-- The star table.
SELECT * FROM star
