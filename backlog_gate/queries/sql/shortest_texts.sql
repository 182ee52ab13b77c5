-- uses: issues
SELECT
    CAST(row_number() OVER (ORDER BY text_len, issue_key NULLS LAST, row_no) AS INTEGER) AS place,
    row_no, issue_key, priority, issue_type, status, text_len, text
FROM issues
QUALIFY place <= 5
