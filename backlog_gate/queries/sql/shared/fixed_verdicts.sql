-- uses: verdicts
SELECT *, if(unscored, 'missing_scores', concat_ws(';', if(c < 0.25, 'low_C', NULL),
    if(s < 0.25, 'low_S', NULL), if(v > 0.75, 'high_V', NULL))) AS fixed_reasons
FROM verdicts
