-- uses: baseline
SELECT count(*) AS n_rows,
    count(*) FILTER (priority = 'Blocker') AS n_blocker,
    count(*) FILTER (priority = 'Critical') AS n_critical,
    count(*) FILTER (priority = 'Major') AS n_major,
    count(*) FILTER (priority = 'Minor') AS n_minor,
    count(*) FILTER (priority = 'Trivial') AS n_trivial,
    coalesce(
        list(issue_key ORDER BY rank_priority_only) FILTER (rank_priority_only <= 10), []
    ) AS top10_issue_keys
FROM baseline
