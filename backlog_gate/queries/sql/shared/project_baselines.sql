-- uses: baseline
SELECT *, row_number() OVER (PARTITION BY project ORDER BY rank_priority_only) AS project_rank,
    count(*) OVER (PARTITION BY project) AS project_rows
FROM baseline
WHERE project IS NOT NULL
