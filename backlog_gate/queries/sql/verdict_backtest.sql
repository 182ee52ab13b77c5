-- uses: verdicts, updates
WITH judged AS (
    SELECT * FROM verdicts
    WHERE issue_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY issue_key ORDER BY rank_priority_only, score_row_no DESC
    ) = 1
), followed AS (
    SELECT i.priority, i.gate_reasons, i.issue_key, count(u.update_id) AS n,
        bool_or(u.summary IS NOT NULL AND u.text != i.text) AS rewritten,
        bool_or(u.priority_ordinal IS NOT NULL AND u.priority != i.priority) AS reprioritised
    FROM judged i LEFT JOIN updates u
        ON u.issue_key = i.issue_key AND u.updated_at IS NOT NULL
        AND (i.updated_at IS NULL OR u.updated_at > i.updated_at)
    GROUP BY ALL
), totals AS (
    SELECT priority, gate_reasons, count(*) AS n_issues, CAST(sum(n) AS BIGINT) AS n_updates,
        count(*) FILTER (rewritten) AS n_rewritten,
        count(*) FILTER (reprioritised) AS n_reprioritised, n_rewritten / n_issues AS rewrite_rate
    FROM followed GROUP BY priority, gate_reasons
)
SELECT totals.*, totals.rewrite_rate / nullif(ready.rewrite_rate, 0) AS rewrite_lift
FROM totals LEFT JOIN totals ready ON ready.priority = totals.priority AND ready.gate_reasons = ''
