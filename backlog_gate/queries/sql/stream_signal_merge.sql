-- uses: newest_signals
SELECT issue_key, max(score) FILTER (signal_name = 'c') AS c,
    max(score) FILTER (signal_name = 's') AS s, max(score) FILTER (signal_name = 'v') AS v,
    max(scored_at) AS scored_at, max(first_at) AS first_complete_at
FROM newest_signals
GROUP BY issue_key
HAVING count(*) = 3
