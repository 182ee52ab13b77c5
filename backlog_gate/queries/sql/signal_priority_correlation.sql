-- uses: baseline, scores
WITH variables(place, name) AS (VALUES (1, 'priority_ordinal'), (2, 'c'), (3, 's'), (4, 'v')),
cells AS (
    SELECT row_no, score_row_no, place, [priority_ordinal, c, s, v][place] AS value
    FROM baseline JOIN scores USING (issue_key), variables
    WHERE complete
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY place ORDER BY value)
        + (count(*) OVER (PARTITION BY place, value) - 1) / 2 AS mean_rank
    FROM cells
), measured AS (
    SELECT a.place AS first_place, b.place AS second_place, count(*) AS n,
        min(a.value) < max(a.value) AND min(b.value) < max(b.value) AS varies,
        corr(a.value, b.value) AS by_value, corr(a.mean_rank, b.mean_rank) AS by_rank
    FROM ranked a JOIN ranked b USING (row_no, score_row_no)
    GROUP BY a.place, b.place
)
SELECT a.name AS var_a, b.name AS var_b, coalesce(n, 0) AS n_pairs,
    if(varies, by_value, NULL) AS pearson, if(varies, by_rank, NULL) AS spearman
FROM variables a JOIN variables b ON a.place < b.place
LEFT JOIN measured ON first_place = a.place AND second_place = b.place
