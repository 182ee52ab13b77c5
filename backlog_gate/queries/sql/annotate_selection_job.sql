-- uses: selections, judged_scores
SELECT row_no, regexp_replace(string_split(file_name, '/')[-1], '\.[^.]*$', '') AS set_name,
    list_rank, issue_key, c, s, v, if(reasons = '', 'ELIGIBLE', 'DEFER') AS gate_label,
    reasons AS gate_reason
FROM (SELECT * FROM selections QUALIFY count(*) OVER (PARTITION BY file_name, issue_key) = 1)
JOIN (SELECT * FROM judged_scores QUALIFY count(*) OVER (PARTITION BY issue_key) = 1)
    USING (issue_key)
WHERE c_text IS NOT NULL AND s_text IS NOT NULL AND v_text IS NOT NULL
