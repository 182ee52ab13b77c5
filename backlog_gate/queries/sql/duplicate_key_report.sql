-- uses: issues
SELECT issue_key, count(*) AS n_rows,
    count(DISTINCT [internal_id, project, created_ts, updated_ts, issue_type, status, priority,
        summary, description]) AS n_versions,
    count(DISTINCT priority) AS n_priorities,
    min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM issues
WHERE issue_key IS NOT NULL
GROUP BY issue_key
HAVING count(*) > 1
