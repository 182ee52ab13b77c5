-- uses: issues
SELECT check_name, bad_value, count(*) AS n_rows, min(row_no) AS first_row_no
FROM (
    SELECT 'unknown_priority' AS check_name, priority AS bad_value, row_no, text_len
    FROM issues WHERE priority_ordinal IS NULL
    UNION ALL
    SELECT 'bad_created_ts', created_ts, row_no, text_len FROM issues WHERE created_at IS NULL
)
WHERE text_len >= 30
GROUP BY ALL
