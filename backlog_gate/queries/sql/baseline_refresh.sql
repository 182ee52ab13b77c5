-- uses: old_backlog, new_backlog
SELECT issue_key, old_rank, new_rank, old_priority, new_priority,
    CASE
        WHEN old_rank IS NULL THEN 'entered'
        WHEN new_rank IS NULL THEN 'left'
        WHEN new_rank < old_rank THEN 'up'
        WHEN new_rank > old_rank THEN 'down'
        ELSE 'same'
    END AS movement
FROM (
    SELECT issue_key, priority AS old_priority,
        row_number() OVER (ORDER BY priority_ordinal, created_at, issue_key) AS old_rank
    FROM old_backlog WHERE rankable
) FULL JOIN (
    SELECT issue_key, priority AS new_priority,
        row_number() OVER (ORDER BY priority_ordinal, created_at, issue_key) AS new_rank
    FROM new_backlog WHERE rankable
) USING (issue_key)
