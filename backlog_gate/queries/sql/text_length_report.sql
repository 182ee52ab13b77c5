-- uses: issues
SELECT 30 AS min_len, count(*) AS rows_before, count(*) FILTER (text_len >= 30) AS rows_after,
    count(*) FILTER (text_len < 30) AS removed_short_text, avg(text_len) AS len_mean,
    stddev_samp(text_len) AS len_std, min(text_len) AS len_min,
    quantile_cont(text_len, 0.25) AS len_p25, quantile_cont(text_len, 0.5) AS len_p50,
    quantile_cont(text_len, 0.75) AS len_p75, max(text_len) AS len_max
FROM issues
