-- uses: issues
SELECT issue_key, project, created_ts, updated_ts, issue_type, status, priority, summary
FROM issues
ORDER BY row_no
LIMIT 50
