-- uses: scores
SELECT issue_key, c, s, v
FROM scores
WHERE issue_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY issue_key ORDER BY score_row_no DESC) = 1
