-- uses: versions
SELECT * FROM versions
WHERE update_id IS NULL
QUALIFY recency = max(recency) OVER (PARTITION BY issue_key)
