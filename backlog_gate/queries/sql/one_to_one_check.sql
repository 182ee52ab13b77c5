-- uses: selections, scores
SELECT side, file_name, issue_key, count(*) AS n_rows, min(row_no) AS first_row_no,
    max(row_no) AS last_row_no
FROM (
    SELECT 'selection' AS side, file_name, issue_key, row_no FROM selections
    UNION ALL SELECT 'scores', NULL, issue_key, score_row_no FROM scores
)
GROUP BY ALL
HAVING count(*) > 1
