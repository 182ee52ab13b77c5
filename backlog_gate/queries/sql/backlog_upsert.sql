-- uses: old_backlog, new_backlog
SELECT issue_key,
    CASE
        WHEN issue_key NOT IN (SELECT issue_key FROM old_backlog) THEN 'inserted'
        WHEN update_id IS NOT NULL THEN 'updated'
        ELSE 'kept'
    END AS outcome,
    update_id, project, created_ts, updated_ts, issue_type, status, priority, summary
FROM new_backlog
