-- uses: delivered_issues
SELECT *, row_number() OVER (
    ORDER BY priority_ordinal, created_at, issue_key NULLS LAST, file_id, record_no
) AS rank_priority_only
FROM delivered_issues
WHERE rankable
