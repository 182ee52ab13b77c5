-- uses: scores, deciles
SELECT scores.*, complete AND s < s_q AS low, complete AND v > v_q AS high,
    CASE WHEN complete THEN concat_ws(';', if(low, 'low_S_q', NULL), if(high, 'high_V_q', NULL))
        ELSE 'missing_scores' END AS reasons
FROM scores, deciles
