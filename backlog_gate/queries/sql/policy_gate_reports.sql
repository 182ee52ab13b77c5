-- uses: gate_policy_check, verdicts, ks
WITH limits AS (
    SELECT policy_name, gate_rule, c_min AS c_limit,
        coalesce(s_min, QUANTILE(s, s_min_quantile)) AS s_limit,
        coalesce(v_max, QUANTILE(v, v_max_quantile)) AS v_limit
    FROM gate_policy_check LEFT JOIN scores ON true
    WHERE status = 'ok'
    GROUP BY policy_name, gate_rule, c_min, s_min, v_max, s_min_quantile, v_max_quantile
)
SELECT policy_name, k, gate_rule, c_limit, s_limit, v_limit,
    count(DISTINCT rank_priority_only) AS baseline_count,
    count(*) FILTER (
        NOT unscored AND coalesce(c >= c_limit, true) AND s >= s_limit AND v <= v_limit
    ) AS ready_count,
    count(rank_priority_only) - ready_count AS deferred_count,
    deferred_count / greatest(baseline_count, 1) AS deferred_rate,
    count(*) FILTER (unscored) AS missing_scores,
    count(*) FILTER (NOT unscored AND c < c_limit) AS low_c,
    count(*) FILTER (NOT unscored AND s < s_limit) AS low_s,
    count(*) FILTER (NOT unscored AND v > v_limit) AS high_v
FROM limits, ks LEFT JOIN verdicts ON rank_priority_only <= k
GROUP BY policy_name, k, gate_rule, c_limit, s_limit, v_limit
