-- uses: backlog_verdicts, ks
SELECT k, backlog_verdicts.* FROM backlog_verdicts JOIN ks ON rank_priority_only <= k
