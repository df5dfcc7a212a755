-- Non-empty lines with their fields, null if the quoting is broken, and those of their file's header.
SELECT *, row_number() OVER in_file = 1 AS is_header, first_value(fields) OVER in_file AS header
FROM (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') THEN list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
        lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)) END AS fields
    FROM export_lines
    WHERE line_text <> ''
)
WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
