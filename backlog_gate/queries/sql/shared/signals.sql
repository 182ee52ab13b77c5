SELECT signal_name, PRESENT(req_id) AS issue_key, if(isfinite(raw), raw, NULL) AS score, scored_at
FROM (
    SELECT 'c' AS signal_name, req_id, criticality AS raw, scored_at FROM criticality_signal
    UNION ALL SELECT 's', req_id, s_final_sys, scored_at FROM specificity_signal
    UNION ALL SELECT 'v', req_id, v_final, scored_at FROM volatility_signal
)
