-- uses: signals
SELECT issue_key AS req_id, count(*) FILTER (signal_name = 'c') AS n_c,
    count(*) FILTER (signal_name = 's') AS n_s, count(*) FILTER (signal_name = 'v') AS n_v,
    n_c * n_s * n_v AS merged_rows, if(merged_rows = 0, 'dropped', 'multiplied') AS finding
FROM signals
WHERE issue_key IS NOT NULL
GROUP BY issue_key
HAVING merged_rows != 1
