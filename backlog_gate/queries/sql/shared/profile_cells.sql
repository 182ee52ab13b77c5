-- uses: profiled = issues
SELECT project,
    unnest(range(10)) AS field_no,
    unnest(['internal_id', 'issue_key', 'project', 'created_ts', 'updated_ts', 'issue_type',
        'status', 'priority', 'summary', 'description']) AS field,
    unnest([internal_id, issue_key, project, created_ts, updated_ts, issue_type,
        status, priority, summary, description]) AS value
FROM profiled
