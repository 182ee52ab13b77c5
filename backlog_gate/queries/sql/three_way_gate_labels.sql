-- uses: verdicts
WITH margins AS (
    SELECT QUANTILE(s, 0.15) AS s_margin, QUANTILE(v, 0.85) AS v_margin FROM scores
), per_issue AS (
    SELECT rank_priority_only, issue_key, priority, min(c) AS c, min(s) AS s, max(v) AS v,
        bool_or(is_ready) AS passes,
        concat_ws(';', if(bool_or(unscored), 'missing_scores', NULL),
            if(bool_or(low), 'low_S_q', NULL), if(bool_or(high), 'high_V_q', NULL)) AS faults,
        concat_ws(';', if(bool_and(is_ready), NULL, 'conflicting_scores'),
            if(bool_or(is_ready AND verdicts.s < s_margin), 'near_low_S_q', NULL),
            if(bool_or(is_ready AND verdicts.v > v_margin), 'near_high_V_q', NULL)) AS doubts
    FROM verdicts, margins
    WHERE rank_priority_only <= 500
    GROUP BY rank_priority_only, issue_key, priority
)
SELECT * EXCLUDE (passes, faults, doubts),
    CASE WHEN NOT passes THEN 'DEFER' WHEN doubts = '' THEN 'ELIGIBLE' ELSE 'INSPECT' END
        AS gate_label,
    if(passes, doubts, faults) AS gate_reason
FROM per_issue
