-- uses: run_files
WITH file_columns AS (
    SELECT file_id, kind, n_rows, records, unnest(header) AS column_name,
        CAST(generate_subscripts(header, 1) AS INTEGER) AS column_no
    FROM run_files
    WHERE kind IN ('criticality', 'specificity', 'volatility', 'scores')
), counted AS (
    SELECT *,
        len(list_filter(records, lambda r: PRESENT(r[column_no]) IS NULL)) AS n_missing,
        len(list_filter(records, lambda r: NUMBER(r[column_no]) IS NOT NULL)) AS n_numbers,
        len(list_filter(records, lambda r: regexp_matches(r[column_no], '[.eE]'))) AS n_fractional
    FROM file_columns
)
SELECT file_id, column_no, kind, column_name,
    CASE
        WHEN n_rows = 0 THEN 'string'
        WHEN n_numbers = n_rows AND n_fractional = 0 THEN 'integer'
        WHEN n_numbers + n_missing = n_rows THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    n_rows, n_missing
FROM counted
