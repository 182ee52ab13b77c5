-- uses: export_lines, export_fields
SELECT file_id, file_name,
    CASE
        WHEN rest = '' THEN 'ok'
        WHEN regexp_matches(rest, '^(?:CSV_FIELD(),)*"(?:[^"]|"")*"[^",\r\n]')
            THEN 'text_after_quote'
        WHEN regexp_full_match(rest, '(?:CSV_FIELD(),)*"(?:[^"]|"")*') THEN 'unclosed_quote'
        ELSE 'extra_field'
    END AS status,
    coalesce(n, 0) AS sound_records, coalesce(n_short, 0) AS short_records
FROM export_lines
LEFT JOIN (
    SELECT file_id, count(*) AS n, count(*) FILTER (len(f) < 10) AS n_short
    FROM export_fields GROUP BY file_id
) USING (file_id)
