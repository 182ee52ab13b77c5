-- uses: to_score = top_selection, text_scores
SELECT issue_key, id AS rank_priority_only, class, c, s, v FROM text_scores
