-- uses: export_file_check, delivered_issues, ks
WITH checked AS (
    SELECT file_id, export_file_check.status != 'ok' AS broken,
        count(*) FILTER (text_len >= 30 AND priority_ordinal IS NULL) AS n_unknown,
        count(*) FILTER (text_len >= 30 AND created_at IS NULL) AS n_undated
    FROM export_file_check LEFT JOIN delivered_issues USING (file_id)
    GROUP BY ALL
), runs AS (
    SELECT file_id,
        CASE WHEN broken THEN 'broken_file' WHEN n_unknown > 0 THEN 'unknown_priority'
            WHEN n_undated > 0 THEN 'bad_created_ts' ELSE 'finished' END AS status,
        if(broken, NULL, if(n_unknown > 0, n_unknown, n_undated)) AS n_bad
    FROM checked
), ranked AS (
    SELECT file_id, issue_key, class, text, row_number() OVER (
        PARTITION BY file_id ORDER BY priority_ordinal, created_at, issue_key NULLS LAST, record_no
    ) AS place
    FROM delivered_issues WHERE rankable QUALIFY place <= 500
), terms AS (
    SELECT file_id, issue_key, class, token, count(*) AS n
    FROM (
        SELECT *, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS token
        FROM ranked WHERE issue_key IS NOT NULL
        QUALIFY place = min(place) OVER (PARTITION BY file_id, issue_key)
    )
    GROUP BY ALL
), scored AS (
    SELECT file_id, issue_key, count(*) FILTER (users = 1) / count(*) AS v, percent_rank() OVER (
        PARTITION BY file_id
        ORDER BY sum(if(length(token) >= 8 OR regexp_matches(token, '[0-9]'), n, 0)) / sum(n)
    ) AS s
    FROM (SELECT *, count(*) OVER (PARTITION BY file_id, class, token) AS users FROM terms)
    GROUP BY file_id, issue_key
), limits AS (
    SELECT file_id, count(s) AS scored_count, QUANTILE(s, 0.1) AS s_q, QUANTILE(v, 0.9) AS v_q
    FROM runs LEFT JOIN scored USING (file_id) WHERE status = 'finished' GROUP BY file_id
), totals AS (
    SELECT limits.file_id, k, scored_count, s_q, v_q, count(place) AS baseline_count,
        count(*) FILTER (s >= s_q AND v <= v_q) AS ready_count,
        baseline_count - ready_count AS deferred_count,
        deferred_count / greatest(baseline_count, 1) AS deferred_rate,
        count(place) FILTER (s IS NULL) AS missing_scores, count(*) FILTER (s < s_q) AS low_s_q,
        count(*) FILTER (v > v_q) AS high_v_q
    FROM limits CROSS JOIN ks
        LEFT JOIN (SELECT * FROM ranked LEFT JOIN scored USING (file_id, issue_key)) judged
        ON judged.file_id = limits.file_id AND place <= k
    GROUP BY limits.file_id, k, scored_count, s_q, v_q
)
SELECT * FROM runs LEFT JOIN totals USING (file_id)
