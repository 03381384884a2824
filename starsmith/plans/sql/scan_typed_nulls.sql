-- The staged extract.
SELECT * FROM staged
