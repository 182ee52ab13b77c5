-- uses: selections, selection_file_check
SELECT file_name,
    CAST(
        row_number() OVER (PARTITION BY file_name ORDER BY rank_value NULLS LAST, row_no) AS INTEGER
    ) AS place,
    row_no, rank_value, issue_key
FROM selections
WHERE file_name IN (SELECT file_name FROM selection_file_check WHERE k = 50 AND can_freeze)
QUALIFY place <= 50
