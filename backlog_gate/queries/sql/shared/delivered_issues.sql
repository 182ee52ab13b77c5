-- uses: export_ingest
SELECT *, CLEANED(summary) AS text, CAST(length(text) AS INTEGER) AS text_len,
    ORDINAL(priority) AS priority_ordinal, NUMBER(created_ts) AS created_at,
    coalesce(issue_type, 'Unknown') AS class,
    text_len >= 30 AND priority_ordinal IS NOT NULL AND created_at IS NOT NULL AS rankable
FROM export_ingest
