-- uses: verdicts
SELECT DISTINCT rank_priority_only AS k,
    count(*) FILTER (is_ready) OVER so_far AS ready_count,
    count(*) FILTER (NOT is_ready) OVER so_far AS deferred_count,
    deferred_count / k AS deferred_rate,
    count(*) FILTER (unscored) OVER so_far AS missing_scores,
    count(*) FILTER (low) OVER so_far AS low_s_q,
    count(*) FILTER (high) OVER so_far AS high_v_q
FROM verdicts
WINDOW so_far AS (ORDER BY rank_priority_only)
