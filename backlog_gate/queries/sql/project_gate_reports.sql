-- uses: project_baselines, scores, ks
WITH limits AS (
    SELECT project, QUANTILE(s, 0.1) AS s_q, QUANTILE(v, 0.9) AS v_q
    FROM (SELECT DISTINCT project, issue_key FROM project_baselines) JOIN scores USING (issue_key)
    GROUP BY project
)
SELECT project, k, s_q, v_q, count(DISTINCT project_rank) AS baseline_count,
    count(*) FILTER (complete AND s >= s_q AND v <= v_q) AS ready_count,
    count(*) - ready_count AS deferred_count, deferred_count / baseline_count AS deferred_rate,
    count(*) FILTER (complete IS NOT TRUE) AS missing_scores,
    count(*) FILTER (complete AND s < s_q) AS low_s_q,
    count(*) FILTER (complete AND v > v_q) AS high_v_q
FROM project_baselines
LEFT JOIN limits USING (project)
LEFT JOIN scores USING (issue_key)
JOIN ks ON project_rank <= k
GROUP BY project, k, s_q, v_q
