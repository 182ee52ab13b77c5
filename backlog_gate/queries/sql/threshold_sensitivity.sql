-- uses: verdicts
WITH s_limits AS (
    SELECT s_pct, QUANTILE(s, s_pct * 0.01) AS s_q
    FROM unnest([0, 5, 10, 15, 20, 25]) AS percents(s_pct) LEFT JOIN scores ON true
    GROUP BY s_pct
), v_limits AS (
    SELECT v_pct, QUANTILE(v, v_pct * 0.01) AS v_q
    FROM unnest([75, 80, 85, 90, 95, 100]) AS percents(v_pct) LEFT JOIN scores ON true
    GROUP BY v_pct
)
SELECT s_pct, v_pct, s_q, v_q, count(*) FILTER (ready) AS ready_count,
    count(*) FILTER (NOT ready) AS deferred_count,
    count(*) FILTER (ready AND at_top) AS top_ready_count,
    count(*) FILTER (NOT ready AND at_top) AS top_deferred_count
FROM (
    SELECT s_pct, v_pct, s_q, v_q, NOT unscored AND s >= s_q AND v <= v_q AS ready,
        rank_priority_only <= 500 AS at_top
    FROM s_limits, v_limits LEFT JOIN verdicts ON true
)
GROUP BY ALL
