-- uses: delivered_baseline, ks
SELECT k, rank_priority_only, file_id, record_no, issue_key, priority, created_ts, text_len, text
FROM delivered_baseline JOIN ks ON rank_priority_only <= k
WHERE (SELECT count(*) FROM delivered_baseline) >= 500
