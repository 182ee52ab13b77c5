-- uses: text_scores
SELECT id AS row_no, issue_key AS req_id, class, c FROM text_scores
