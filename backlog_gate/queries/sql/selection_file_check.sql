-- uses: selections, ks
SELECT file_name, k, count(*) AS n_rows, count(*) - count(list_rank) AS missing_ranks,
    count(list_rank) - count(rank_value) AS bad_ranks, greatest(k - n_rows, 0) AS shortfall,
    shortfall = 0 AND bad_ranks = 0 AS can_freeze
FROM selections, ks
GROUP BY file_name, k
