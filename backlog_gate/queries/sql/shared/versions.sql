-- uses: issues, updates
SELECT *, row_number() OVER (
    PARTITION BY issue_key ORDER BY updated_at NULLS FIRST, update_id NULLS FIRST, row_no
) AS recency
FROM (SELECT * FROM issues UNION ALL BY NAME SELECT * FROM updates)
WHERE issue_key IS NOT NULL
