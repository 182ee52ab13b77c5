-- uses: candidates = selection_positions, verdicts, ks
SELECT file_name, k, count(DISTINCT place) AS baseline_count,
    count(*) FILTER (is_ready) AS ready_count, count(*) FILTER (NOT is_ready) AS deferred_count,
    deferred_count / baseline_count AS deferred_rate, count(*) FILTER (unscored) AS missing_scores,
    count(*) FILTER (low) AS low_s_q, count(*) FILTER (high) AS high_v_q
FROM verdicts JOIN ks ON place <= k
GROUP BY file_name, k
