-- uses: issues
SELECT *, row_number() OVER (
    ORDER BY priority_ordinal, created_at, issue_key NULLS LAST, row_no
) AS rank_priority_only
FROM issues
WHERE rankable
