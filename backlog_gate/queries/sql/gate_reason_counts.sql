-- uses: fixed_gate_job
SELECT k, reason, count(*) AS n_verdicts
FROM (
    SELECT k, unnest(string_split(gate_reasons, ';')) AS reason
    FROM fixed_gate_job WHERE NOT is_ready
)
GROUP BY k, reason
