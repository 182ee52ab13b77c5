-- uses: stored_scores, arrived = stream_signal_merge
SELECT issue_key, c, s, v,
    if(issue_key IN (SELECT issue_key FROM stored_scores), 'updated', 'inserted') AS outcome
FROM arrived
UNION ALL
SELECT *, 'kept' FROM stored_scores ANTI JOIN arrived USING (issue_key)
