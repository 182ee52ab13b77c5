-- uses: verdicts
SELECT rank_priority_only, score_row_no, issue_key, c, s, v, gate_reasons, is_ready FROM verdicts
