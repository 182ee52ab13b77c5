-- uses: candidates = baseline_refresh, verdicts
SELECT new_rank AS rank_priority_only, score_row_no, issue_key, new_priority AS priority,
    gate_reasons, is_ready
FROM verdicts
WHERE new_rank <= 500
