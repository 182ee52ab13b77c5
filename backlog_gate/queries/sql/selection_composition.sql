-- uses: verdicts, ks
WITH staged AS (
    SELECT k, stage, priority, class, c, s, v, text_len,
        count(*) OVER (PARTITION BY k, stage) AS in_stage
    FROM verdicts
    JOIN ks ON rank_priority_only <= k
    JOIN unnest(['priority_only', 'gated']) AS stages(stage) ON is_ready OR stage = 'priority_only'
)
SELECT k, stage, facet, item, count(*) AS n_verdicts, count(*) / max(in_stage) AS share,
    avg(c) AS mean_c, avg(s) AS mean_s, avg(v) AS mean_v, avg(text_len) AS mean_text_len
FROM (
    SELECT *, unnest(['all', 'priority', 'class']) AS facet,
        unnest(['all', priority, class]) AS item
    FROM staged
)
GROUP BY k, stage, facet, item
