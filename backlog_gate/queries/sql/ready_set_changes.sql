-- uses: baseline_refresh, stored_scores, scores_upsert
WITH sides AS (
    SELECT 'old' AS side, issue_key, c, s, v FROM stored_scores
    UNION ALL SELECT 'new', issue_key, c, s, v FROM scores_upsert
), ready AS (
    SELECT side, issue_key
    FROM sides JOIN (
        SELECT side, QUANTILE(s, 0.1) AS s_q, QUANTILE(v, 0.9) AS v_q FROM sides GROUP BY side
    ) USING (side)
    WHERE c IS NOT NULL AND s >= s_q AND v <= v_q
)
SELECT *, old_state != new_state AS changed
FROM (
    SELECT issue_key, old_rank, new_rank,
        CASE
            WHEN old_rank IS NULL OR old_rank > 500 THEN 'outside'
            WHEN issue_key IN (SELECT issue_key FROM ready WHERE side = 'old') THEN 'ready'
            ELSE 'deferred'
        END AS old_state,
        CASE
            WHEN new_rank IS NULL OR new_rank > 500 THEN 'outside'
            WHEN issue_key IN (SELECT issue_key FROM ready WHERE side = 'new') THEN 'ready'
            ELSE 'deferred'
        END AS new_state
    FROM baseline_refresh
    WHERE old_rank <= 500 OR new_rank <= 500
)
