-- uses: project_baselines, ks
SELECT project, k, project_rank, project_rows, row_no, issue_key, priority
FROM project_baselines JOIN ks ON project_rank <= k
