-- uses: delivered_issues
SELECT project, count(DISTINCT file_id) AS n_files, count(*) AS n_records,
    count(*) FILTER (text_len < 30) AS n_short, count(*) FILTER (rankable) AS n_rankable,
    max(received_at) AS last_received_at
FROM delivered_issues JOIN export_files USING (file_id)
GROUP BY project
