SELECT row_no AS score_row_no, PRESENT(t.issue_key) AS issue_key,
    PRESENT(t.c) AS c_text, PRESENT(t.s) AS s_text, PRESENT(t.v) AS v_text,
    NUMBER(t.c) AS c, NUMBER(t.s) AS s, NUMBER(t.v) AS v,
    NUMBER(t.c) IS NOT NULL AND NUMBER(t.s) IS NOT NULL AND NUMBER(t.v) IS NOT NULL AS complete
FROM issue_scores t
