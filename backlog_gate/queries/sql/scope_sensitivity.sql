-- uses: verdicts, ks
WITH scopes(scope_name, depth) AS (
    SELECT 'top_' || k, k FROM ks
    UNION ALL SELECT 'baseline', (SELECT count(*) FROM candidates)
    UNION ALL SELECT 'all_scores', NULL
), placed AS (
    SELECT score_row_no, s, v, best_rank
    FROM scores LEFT JOIN (
        SELECT issue_key, min(rank_priority_only) AS best_rank FROM candidates GROUP BY issue_key
    ) USING (issue_key)
), limits AS (
    SELECT scope_name, count(score_row_no) AS n_score_rows,
        QUANTILE(s, 0.1) AS s_q, QUANTILE(v, 0.9) AS v_q
    FROM scopes LEFT JOIN placed ON depth IS NULL OR best_rank <= depth
    GROUP BY scope_name
)
SELECT scope_name, n_score_rows, s_q, v_q, count(*) FILTER (ready) AS ready_count,
    count(*) FILTER (NOT ready) AS deferred_count,
    count(*) FILTER (is_ready AND NOT ready) AS newly_deferred,
    count(*) FILTER (ready AND NOT is_ready) AS newly_ready
FROM (
    SELECT limits.*, is_ready,
        NOT unscored AND coalesce(s >= s_q, true) AND coalesce(v <= v_q, true) AS ready
    FROM limits LEFT JOIN verdicts ON rank_priority_only <= 500
)
GROUP BY ALL
