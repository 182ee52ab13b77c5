-- uses: signals
SELECT issue_key, c.score AS c, s.score AS s, v.score AS v
FROM signals c JOIN signals s USING (issue_key) JOIN signals v USING (issue_key)
WHERE c.signal_name = 'c' AND s.signal_name = 's' AND v.signal_name = 'v'
