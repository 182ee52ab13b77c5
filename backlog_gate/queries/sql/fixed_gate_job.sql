-- uses: fixed_verdicts, ks
SELECT k, rank_priority_only, score_row_no, issue_key, c, s, v, fixed_reasons AS gate_reasons,
    fixed_reasons = '' AS is_ready
FROM fixed_verdicts JOIN ks ON rank_priority_only <= k
