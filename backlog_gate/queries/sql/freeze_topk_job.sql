-- uses: baseline, ks
SELECT k, rank_priority_only, 'baseline_topk_' || k AS set_name, row_no, issue_key, priority,
    created_ts, text_len
FROM baseline JOIN ks ON rank_priority_only <= k
WHERE (SELECT count(*) FROM baseline) >= 500
