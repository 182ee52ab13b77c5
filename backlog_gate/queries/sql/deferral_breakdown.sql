-- uses: verdicts
SELECT concat_ws(',', if(grouping(project) = 0, 'project', NULL),
        if(grouping(priority) = 0, 'priority', NULL),
        if(grouping(class) = 0, 'class', NULL)) AS grouped_by,
    project, priority, class, count(DISTINCT rank_priority_only) AS baseline_count,
    count(*) FILTER (is_ready) AS ready_count, count(*) FILTER (NOT is_ready) AS deferred_count,
    deferred_count / baseline_count AS deferred_rate, count(*) FILTER (unscored) AS missing_scores,
    count(*) FILTER (low) AS low_s_q, count(*) FILTER (high) AS high_v_q
FROM verdicts
GROUP BY CUBE (project, priority, class)
HAVING count(*) > 0
