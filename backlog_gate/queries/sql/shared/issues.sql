SELECT *, CLEANED(summary) AS text, CAST(length(text) AS INTEGER) AS text_len,
    ORDINAL(priority) AS priority_ordinal, NUMBER(created_ts) AS created_at,
    NUMBER(updated_ts) AS updated_at, coalesce(issue_type, 'Unknown') AS class,
    text_len >= 30 AND priority_ordinal IS NOT NULL AND created_at IS NOT NULL AS rankable
FROM (
    SELECT row_no, PRESENT(internal_id) AS internal_id, PRESENT(issue_key) AS issue_key,
        PRESENT(project) AS project, PRESENT(created_ts) AS created_ts,
        PRESENT(updated_ts) AS updated_ts, PRESENT(issue_type) AS issue_type,
        PRESENT(status) AS status, PRESENT(priority) AS priority, PRESENT(summary) AS summary,
        PRESENT(description) AS description
    FROM issue_export
)
