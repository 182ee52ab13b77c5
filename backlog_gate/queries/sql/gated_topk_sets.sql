-- uses: verdicts, ks
SELECT k, rank_priority_only, issue_key, project, created_ts, updated_ts, issue_type, status,
    priority, priority_ordinal, text_len, text, score_row_no, c, s, v
FROM verdicts JOIN ks ON rank_priority_only <= k
WHERE is_ready
