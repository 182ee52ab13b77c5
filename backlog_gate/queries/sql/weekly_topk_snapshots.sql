-- uses: versions
WITH weeks AS (
    SELECT week_start, row_number() OVER (ORDER BY week_start) AS week_no
    FROM (
        SELECT DISTINCT CAST(date_trunc('week', make_timestamp(epoch_us(received_at))) AS DATE)
            AS week_start
        FROM issue_updates
    )
), backlogs AS (
    SELECT week_start, week_no, issue_key, priority, priority_ordinal, created_at, rankable
    FROM weeks JOIN versions ON update_id IS NULL OR epoch(received_at) < epoch(week_start + 7)
    QUALIFY recency = max(recency) OVER (PARTITION BY week_no, issue_key)
), tops AS (
    SELECT *, row_number() OVER (
        PARTITION BY week_no ORDER BY priority_ordinal, created_at, issue_key
    ) AS place
    FROM backlogs
    WHERE rankable
    QUALIFY place <= 500
)
SELECT tops.week_start, tops.place AS rank_priority_only, tops.issue_key, tops.priority,
    earlier.place AS previous_rank
FROM tops
LEFT JOIN tops earlier ON earlier.issue_key = tops.issue_key AND earlier.week_no = tops.week_no - 1
