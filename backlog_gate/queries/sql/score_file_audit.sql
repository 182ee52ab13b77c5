-- uses: run_files
WITH file_scores AS (
    SELECT file_id, signal_name, n_rows,
        coalesce(array_to_string(
            list_filter(['issue_key', 'C', 'S', 'V'], lambda name: NOT list_contains(header, name)),
            ','
        ), '') AS missing_columns,
        missing_columns = '' AS passed,
        list_transform(records, lambda r: r[list_position(header, signal_name)]) AS texts
    FROM run_files, unnest(['C', 'S', 'V']) AS names(signal_name)
    WHERE kind = 'scores'
), parsed AS (
    SELECT *, if(passed, list_transform(texts, lambda t: NUMBER(t)), NULL) AS numbers
    FROM file_scores
)
SELECT file_id, signal_name, n_rows, missing_columns, passed,
    len(list_filter(numbers, lambda x: x IS NULL)) AS n_unusable,
    list_min(numbers) AS min_value, list_max(numbers) AS max_value,
    n_unusable = 0 AND least(
        len(list_filter(numbers, lambda x, i: x < numbers[i + 1])),
        len(list_filter(numbers, lambda x, i: x > numbers[i + 1]))
    ) = 0 AS monotonic
FROM parsed
