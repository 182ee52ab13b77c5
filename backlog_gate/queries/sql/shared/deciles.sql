-- uses: scores
SELECT QUANTILE(s, 0.1) AS s_q, QUANTILE(v, 0.9) AS v_q FROM scores
