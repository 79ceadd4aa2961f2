-- The rows of `lines`, which the using query provides, with each line's list of field values.
SELECT *, list_transform(
    regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')) AS fields
FROM lines
