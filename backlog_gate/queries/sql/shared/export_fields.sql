-- uses: export_lines
SELECT file_id, received_at, rest = '' AS sound, record_no,
    list_transform(
        regexp_extract_all(line || ',', '(CSV_FIELD()),', 1),
        lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
    ) AS f
FROM (
    SELECT file_id, received_at, rest, unnest(lines) AS line,
        generate_subscripts(lines, 1) AS record_no
    FROM export_lines
)
