-- The staged table.
SELECT * FROM staged
