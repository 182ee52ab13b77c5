-- uses: verdicts, deciles, ks
SELECT k, 'LOCKED_GATE_V2' AS gate_rule, s_q, v_q,
    count(DISTINCT rank_priority_only) AS baseline_count,
    count(*) FILTER (is_ready) AS ready_count, count(*) FILTER (NOT is_ready) AS deferred_count,
    deferred_count / greatest(baseline_count, 1) AS deferred_rate,
    count(*) FILTER (unscored) AS missing_scores, count(*) FILTER (low) AS low_s_q,
    count(*) FILTER (high) AS high_v_q
FROM deciles, ks LEFT JOIN verdicts ON rank_priority_only <= k
GROUP BY k, s_q, v_q
