-- uses: run_files
WITH latest AS (
    SELECT *, if(kind = 'scores', ['issue_key', 'C', 'S', 'V'], ['issue_key']) AS required,
        list_filter(header, lambda name, i:
            list_position(header, name) = i AND NOT list_contains(required, name)) AS further
    FROM run_files
    QUALIFY file_id = max(file_id) OVER (PARTITION BY run_id, kind)
), runs AS (
    SELECT run_id, a.header AS x_header, a.further AS x_names, b.header AS y_header,
        b.further AS y_names
    FROM latest a JOIN latest b USING (run_id)
    WHERE a.kind = 'scorer_input' AND list_has_all(a.header, a.required)
        AND b.kind = 'scores' AND list_has_all(b.header, b.required)
), cells AS (
    SELECT *, record[list_position(header, 'issue_key')] AS key_text,
        record[list_position(header, 'C')] AS c_text, record[list_position(header, 'S')] AS s_text,
        record[list_position(header, 'V')] AS v_text
    FROM (
        SELECT run_id, kind, header, unnest(records) AS record,
            generate_subscripts(records, 1) AS record_no
        FROM latest
    )
), typed AS (
    SELECT run_id, kind, record, record_no, PRESENT(key_text) AS issue_key, NUMBER(c_text) AS c,
        NUMBER(s_text) AS s, NUMBER(v_text) AS v
    FROM cells
), limits AS (
    SELECT run_id, QUANTILE(s, 0.1) AS s_q, QUANTILE(v, 0.9) AS v_q
    FROM typed WHERE kind = 'scores' GROUP BY run_id
)
SELECT x.run_id, x.record_no, y.record_no AS score_record_no, x.issue_key, y.c, y.s, y.v, s_q, v_q,
    CASE WHEN y.c IS NULL OR y.s IS NULL OR y.v IS NULL THEN 'missing_scores'
        ELSE concat_ws(';', if(y.s < s_q, 'low_S_q', NULL), if(y.v > v_q, 'high_V_q', NULL))
    END AS gate_reasons,
    gate_reasons = '' AS is_ready,
    list_transform(
        list_transform(x_names, lambda name: [
            name || if(list_contains(y_header, name), '_x', ''),
            x.record[list_position(x_header, name)]
        ]) || list_transform(y_names, lambda name: [
            name || if(list_contains(x_header, name), '_y', ''),
            y.record[list_position(y_header, name)]
        ]),
        lambda pair: {'name': pair[1], 'value': PRESENT(pair[2])}
    ) AS carried
FROM runs JOIN typed x USING (run_id) LEFT JOIN limits USING (run_id)
    LEFT JOIN typed y ON y.run_id = x.run_id AND y.kind = 'scores' AND y.issue_key = x.issue_key
WHERE x.kind = 'scorer_input'
