SELECT file_id, file_name, received_at, substr(body, length(sound) + 1) AS rest,
    list_filter(
        regexp_extract_all(sound, '((?:CSV_FIELD(),)*CSV_FIELD())[\r\n]', 1),
        lambda line: CLEANED(line) != ''
    ) AS lines
FROM (
    SELECT *, regexp_replace(csv_text, '^\x{FEFF}', '') || chr(10) AS body,
        regexp_extract(body, '^(?:CSV_FIELD()(?:,CSV_FIELD()){0,9}(?:,(?:"")?)*[\r\n])*') AS sound
    FROM export_files
)
