-- uses: text_scores
SELECT id AS row_no, issue_key AS req_id, class, n_tokens, n_own, v FROM text_scores
