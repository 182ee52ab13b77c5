-- uses: issues
SELECT row_no, issue_key, project, issue_type, priority, text, text_len
FROM issues
WHERE text_len >= 30
