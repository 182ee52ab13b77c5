-- uses: stored_scores, newest_signals
WITH pairs AS (
    SELECT signal_name, CASE signal_name WHEN 'c' THEN c WHEN 's' THEN s ELSE v END AS earlier,
        score AS later
    FROM stored_scores JOIN newest_signals USING (issue_key)
    WHERE earlier IS NOT NULL
)
SELECT signal_name, count(later) AS n_keys, avg(earlier) AS old_mean, avg(later) AS new_mean,
    QUANTILE(earlier, 0.1) AS old_p10, QUANTILE(later, 0.1) AS new_p10,
    QUANTILE(earlier, 0.9) AS old_p90, QUANTILE(later, 0.9) AS new_p90,
    avg(abs(later - earlier)) AS mean_abs_change, max(abs(later - earlier)) AS max_abs_change
FROM unnest(['c', 's', 'v']) AS names(signal_name) LEFT JOIN pairs USING (signal_name)
GROUP BY signal_name
