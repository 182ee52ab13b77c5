-- uses: baseline, scores
SELECT
    CASE
        WHEN issue_key IN (SELECT issue_key FROM baseline WHERE rank_priority_only <= 500)
            THEN 'top_500'
        WHEN issue_key IN (SELECT issue_key FROM baseline) THEN 'ranked'
        WHEN issue_key IN (SELECT issue_key FROM issues) THEN 'unranked'
        ELSE 'not_exported'
    END AS standing,
    CASE WHEN usable THEN 'complete' WHEN n > 0 THEN 'incomplete' ELSE 'unscored' END AS coverage,
    count(*) AS n_keys, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_score_rows
FROM (SELECT issue_key FROM issues UNION SELECT issue_key FROM scores)
LEFT JOIN (
    SELECT issue_key, count(*) AS n, bool_or(complete) AS usable FROM scores GROUP BY issue_key
) USING (issue_key)
WHERE issue_key IS NOT NULL
GROUP BY standing, coverage
