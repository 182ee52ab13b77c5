-- uses: updates
SELECT update_id, issue_key,
    CASE
        WHEN text_len < 30 THEN 'short_text'
        WHEN priority_ordinal IS NULL THEN 'unknown_priority'
        WHEN created_at IS NULL THEN 'bad_created_ts'
        ELSE 'accepted'
    END AS outcome,
    priority_ordinal, text_len, text
FROM updates
