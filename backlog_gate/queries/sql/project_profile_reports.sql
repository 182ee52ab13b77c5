-- uses: profile_cells
WITH frequencies AS (
    SELECT project, field, list({item: value, n: n} ORDER BY n DESC, value) AS entries
    FROM (
        SELECT project, field, value, count(*) AS n
        FROM profile_cells
        WHERE field IN ('priority', 'issue_type', 'status') AND value IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
), lists AS (
    SELECT project, any_value(entries) FILTER (field = 'priority') AS priorities,
        any_value(entries) FILTER (field = 'issue_type') AS types,
        any_value(entries) FILTER (field = 'status') AS statuses
    FROM frequencies GROUP BY project
), gaps AS (
    SELECT project, list({item: field, n: n} ORDER BY field_no) AS missing_per_column
    FROM (
        SELECT project, field_no, field, count(*) - count(value) AS n
        FROM profile_cells GROUP BY ALL
    )
    GROUP BY project
), totals AS (
    SELECT project, count(*) AS n_rows, count(DISTINCT issue_key) AS unique_issue_keys
    FROM profiled GROUP BY project
)
SELECT totals.*, n_rows - unique_issue_keys AS duplicate_issue_keys, missing_per_column,
    coalesce(priorities, []) AS priority_counts, coalesce(types[:10], []) AS issue_type_top10,
    coalesce(statuses[:10], []) AS status_top10
FROM totals
JOIN gaps ON gaps.project IS NOT DISTINCT FROM totals.project
LEFT JOIN lists ON lists.project IS NOT DISTINCT FROM totals.project
