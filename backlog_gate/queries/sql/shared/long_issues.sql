-- uses: issues
SELECT row_no AS id, issue_key, class, text FROM issues WHERE text_len >= 30
