-- uses: baseline = delivered_baseline, selection_to_scores, ks
WITH limits AS (
    SELECT count(*) AS scored_count, QUANTILE(s, 0.1) AS s_q, QUANTILE(v, 0.9) AS v_q
    FROM selection_to_scores
), scored AS (
    SELECT baseline.rank_priority_only AS place, s, v
    FROM baseline LEFT JOIN selection_to_scores USING (issue_key)
)
SELECT k, scored_count, s_q, v_q, count(place) AS baseline_count,
    count(*) FILTER (s >= s_q AND v <= v_q) AS ready_count,
    baseline_count - ready_count AS deferred_count,
    deferred_count / greatest(baseline_count, 1) AS deferred_rate,
    count(place) FILTER (s IS NULL) AS missing_scores, count(*) FILTER (s < s_q) AS low_s_q,
    count(*) FILTER (v > v_q) AS high_v_q
FROM limits, ks LEFT JOIN scored ON place <= k
GROUP BY k, scored_count, s_q, v_q
