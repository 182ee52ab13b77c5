-- uses: candidates = updates, verdicts
SELECT update_id, score_row_no, issue_key, priority, received_at, gate_reasons
FROM verdicts
WHERE priority IN ('Blocker', 'Critical') AND NOT is_ready
