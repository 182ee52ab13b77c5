-- uses: issues, judged_scores
SELECT project, count(*) AS n_rows, count(*) FILTER (stage = 1) AS short_text,
    count(*) FILTER (stage = 2) AS unknown_priority, count(*) FILTER (stage = 3) AS bad_created_ts,
    count(*) FILTER (stage = 6) AS unscored, count(*) FILTER (stage = 4) AS ready,
    count(*) FILTER (stage = 5) AS deferred
FROM (
    SELECT project,
        CASE
            WHEN text_len < 30 THEN 1
            WHEN priority_ordinal IS NULL THEN 2
            WHEN created_at IS NULL THEN 3
            WHEN issue_key IN (SELECT issue_key FROM judged_scores WHERE reasons = '') THEN 4
            WHEN issue_key IN (SELECT issue_key FROM judged_scores WHERE complete) THEN 5
            ELSE 6
        END AS stage
    FROM issues
)
GROUP BY project
