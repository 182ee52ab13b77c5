-- uses: selection_to_scores, signals
SELECT issue_key, score AS c, s, v
FROM selection_to_scores JOIN signals USING (issue_key)
WHERE signal_name = 'c'
