-- uses: run_files
SELECT *, bool_and(missing_columns = '') OVER (PARTITION BY file_id) AS file_ok
FROM (
    SELECT file_id, scorer, run_id, n_rows,
        coalesce(
            array_to_string(list_filter(needs, lambda name: NOT list_contains(header, name)), ','),
            ''
        ) AS missing_columns
    FROM run_files, (VALUES
        ('criticality', ['class', 'system']),
        ('specificity', ['class', 'req_id', 'source', 'system']),
        ('volatility', ['class', 'req_id', 'system'])
    ) AS scorers(scorer, needs)
    WHERE kind = 'scorer_input'
)
