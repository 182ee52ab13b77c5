-- uses: baseline
SELECT rank_priority_only AS id, issue_key, class, text
FROM baseline
WHERE rank_priority_only <= 500 AND issue_key IS NOT NULL
QUALIFY rank_priority_only = min(rank_priority_only) OVER (PARTITION BY issue_key)
