WITH split AS (
    SELECT file_id, run_id, kind, regexp_replace(csv_text, '^\x{FEFF}', '') || chr(10) AS body,
        list_filter(
            regexp_extract_all(body, '((?:CSV_FIELD(),)*CSV_FIELD())[\r\n]', 1),
            lambda line: CLEANED(line) != ''
        ) AS lines
    FROM stage_files
), parsed AS (
    SELECT *, list_transform(lines, lambda line: list_transform(
        regexp_extract_all(line || ',', '(CSV_FIELD()),', 1),
        lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
    )) AS cells
    FROM split
), checked AS (
    SELECT *, regexp_full_match(body, '(?:CSV_FIELD()[,\r\n])*') AND len(cells) > 0
        AND len(list_filter(
            flatten(list_transform(cells, lambda r: r[len(cells[1]) + 1:])), lambda f: f != ''
        )) = 0 AS readable
    FROM parsed
)
SELECT file_id, run_id, kind, if(readable, cells[1], []) AS header,
    if(readable, cells[2:], []) AS records, len(records) AS n_rows,
    list_filter(
        CASE kind
            WHEN 'criticality' THEN ['Criticality', 'criticality', 'C', 'criticality_score']
            WHEN 'specificity' THEN ['S_final_sys', 'specificity', 'S', 'specificity_score']
            WHEN 'volatility' THEN ['V_final', 'volatility', 'V', 'volatility_score']
        END,
        lambda name: readable AND list_contains(cells[1], name)
    )[1] AS score_column
FROM checked
