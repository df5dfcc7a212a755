WITH names AS (
    SELECT file_id, generate_subscripts(header, 1)::INTEGER AS column_no, unnest(header) AS column_name
    FROM export_fields WHERE is_header
), cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS field
    FROM export_fields WHERE NOT is_header AND len(fields) = len(header)
)
SELECT file_id, names.column_no, column_name,
    CASE
        WHEN count(nullif(field, '')) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS BIGINT) IS NOT NULL)
            FILTER (field <> '') THEN 'integer'
        WHEN bool_and(regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
            FILTER (field <> '') THEN 'float'
        ELSE 'text'
    END AS inferred_type,
    count(*) FILTER (field <> '') AS n_values,
    count(*) FILTER (field = '') AS n_empty
FROM names LEFT JOIN cells USING (file_id, column_no)
GROUP BY 1, 2, 3
