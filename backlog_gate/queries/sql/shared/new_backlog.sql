-- uses: versions
SELECT * FROM versions QUALIFY recency = max(recency) OVER (PARTITION BY issue_key)
