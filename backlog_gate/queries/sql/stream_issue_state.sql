-- uses: updates
SELECT issue_key, update_id, updated_ts, project, status, priority,
    min(received_at) OVER (PARTITION BY issue_key) AS first_received_at,
    max(received_at) OVER (PARTITION BY issue_key) AS last_received_at
FROM updates
WHERE issue_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY issue_key ORDER BY updated_at DESC NULLS LAST, update_id DESC
) = 1
