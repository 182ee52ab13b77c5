SELECT row_no, file_name, PRESENT(t.list_rank) AS list_rank, NUMBER(t.list_rank) AS rank_value,
    PRESENT(t.issue_key) AS issue_key
FROM selection_rows t
