-- uses: profiled = export_ingest, profile_cells
SELECT 'total' AS section,
    unnest(['rows', 'unique_issue_keys', 'duplicate_issue_keys']) AS item,
    unnest([count(*), count(DISTINCT issue_key), count(*) - count(DISTINCT issue_key)]) AS n
FROM profiled
UNION ALL
SELECT 'missing', name, (SELECT count(*) FROM profile_cells WHERE field = name AND value IS NULL)
FROM unnest(['internal_id', 'issue_key', 'project', 'created_ts', 'updated_ts', 'issue_type',
    'status', 'priority', 'summary', 'description']) AS fields(name)
UNION ALL
SELECT field, value, count(*)
FROM profile_cells
WHERE field IN ('priority', 'project', 'issue_type', 'status') AND value IS NOT NULL
GROUP BY field, value
QUALIFY field IN ('priority', 'project')
    OR row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value) <= 10
