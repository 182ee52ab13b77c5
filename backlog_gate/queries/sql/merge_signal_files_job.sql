-- uses: run_files
WITH cells AS (
    SELECT run_id, kind, record[list_position(header, 'req_id')] AS req_id,
        record[list_position(header, score_column)] AS score
    FROM (SELECT run_id, kind, header, score_column, unnest(records) AS record FROM run_files)
    WHERE score_column IS NOT NULL
), signal AS (
    SELECT run_id, kind, PRESENT(req_id) AS issue_key, NUMBER(cells.score) AS score FROM cells
)
SELECT run_id, issue_key, c.score AS c, s.score AS s, v.score AS v
FROM signal c JOIN signal s USING (run_id, issue_key) JOIN signal v USING (run_id, issue_key)
WHERE c.kind = 'criticality' AND s.kind = 'specificity' AND v.kind = 'volatility'
