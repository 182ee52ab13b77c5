-- uses: candidates = baseline, judged_scores
SELECT candidates.*, score_row_no, c, s, v, coalesce(reasons, 'missing_scores') AS gate_reasons,
    gate_reasons = '' AS is_ready, gate_reasons = 'missing_scores' AS unscored,
    coalesce(low, false) AS low, coalesce(high, false) AS high
FROM candidates LEFT JOIN judged_scores USING (issue_key)
