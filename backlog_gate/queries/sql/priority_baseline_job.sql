-- uses: baseline
SELECT rank_priority_only, row_no, issue_key, project, created_ts, updated_ts, issue_type, status,
    priority, priority_ordinal, text_len, text
FROM baseline
