-- uses: issues
SELECT row_no, internal_id, issue_key, project, created_ts, updated_ts, issue_type, status,
    priority, summary, description
FROM issues
