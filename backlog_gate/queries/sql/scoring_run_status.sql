-- uses: run_files
SELECT expected.run_id, signal_name,
    CASE
        WHEN file_id IS NULL THEN 'to_compute'
        WHEN list_contains(header, 'req_id') AND score_column IS NOT NULL THEN 'reusable'
        ELSE 'unusable'
    END AS status,
    file_id, n_rows, score_column
FROM (
    SELECT DISTINCT run_id, unnest(['criticality', 'specificity', 'volatility']) AS signal_name
    FROM stage_files
) AS expected
LEFT JOIN run_files ON run_files.run_id = expected.run_id AND kind = signal_name
