-- First delivery (delivered_at, then row_ord) of each present raw row_id.
SELECT * FROM order_lines_delta
WHERE row_id IS NOT NULL AND row_id NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY delivered_at, row_ord) = 1
