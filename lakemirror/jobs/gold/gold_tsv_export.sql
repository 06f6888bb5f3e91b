SELECT view_name, row_number() OVER (PARTITION BY view_name ORDER BY encode(line)) AS line_no, line
FROM (
    SELECT view_name, array_to_string(
        [replace(replace(replace(replace(f, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r') FOR f IN fields],
        chr(9)
    ) AS line
    FROM gold_rows
    WHERE state = 'source'
)
