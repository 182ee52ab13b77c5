-- uses: text_scores
SELECT id AS row_no, issue_key AS req_id, detail, s FROM text_scores
