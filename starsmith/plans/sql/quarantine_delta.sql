-- Valid delivered lines, staged.
SELECT * FROM delta_valid
