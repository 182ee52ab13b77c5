-- uses: selections, scores
SELECT file_name,
    CAST(
        row_number() OVER (PARTITION BY file_name ORDER BY row_no, score_row_no) AS INTEGER
    ) AS example_no,
    row_no, selections.issue_key, score_row_no,
    concat_ws(',', if(c_text IS NULL, 'C', NULL), if(s_text IS NULL, 'S', NULL),
        if(v_text IS NULL, 'V', NULL)) AS missing_signals,
    count(*) OVER (PARTITION BY file_name) AS n_gaps
FROM selections LEFT JOIN scores USING (issue_key)
WHERE c_text IS NULL OR s_text IS NULL OR v_text IS NULL
QUALIFY example_no <= 20
