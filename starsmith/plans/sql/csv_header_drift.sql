-- Header of each CSV file against the 24 required names.
WITH req AS (SELECT ['Row ID', 'Order ID', 'Order Date', 'Ship Date', 'Ship Mode', 'Customer ID',
                     'Customer Name', 'Segment', 'City', 'State', 'Country', 'Postal Code', 'Market',
                     'Region', 'Product ID', 'Category', 'Sub-Category', 'Product Name', 'Sales',
                     'Quantity', 'Discount', 'Profit', 'Shipping Cost', 'Order Priority'] AS r),
h AS (SELECT file_name, string_split(decode(line), ',') AS header FROM extract_csv_lines WHERE line_no = 1)
SELECT file_name, CAST(len(header) AS BIGINT) AS columns,
       list_filter(header, lambda x: NOT list_contains(r, x)) AS extra_columns,
       list_filter(r, lambda x: NOT list_contains(header, x)) AS missing_columns,
       list_transform(list_filter(r, lambda x: list_contains(header, x)), lambda x: list_position(header, x))
         = list_sort(list_transform(list_filter(r, lambda x: list_contains(header, x)), lambda x: list_position(header, x))) AS same_order
FROM h, req
