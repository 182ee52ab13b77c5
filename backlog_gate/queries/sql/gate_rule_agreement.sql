-- uses: fixed_verdicts
SELECT fixed_reasons, gate_reasons AS quantile_reasons, (fixed_reasons = '') = is_ready AS agree,
    count(*) AS n_verdicts, min(rank_priority_only) AS best_rank
FROM fixed_verdicts
GROUP BY ALL
