-- uses: updates
SELECT DATE '1970-01-01' + CAST(floor(updated_at / 86400) AS INTEGER) AS event_day,
    count(*) AS n_updates, count(*) FILTER (epoch(received_at) - updated_at > 3600) AS n_late,
    count(*) FILTER (text_len < 30) AS n_short,
    count(*) FILTER (priority_ordinal IS NULL) AS n_unknown_priority,
    count(*) FILTER (created_at IS NULL) AS n_bad_created_ts
FROM updates
WHERE updated_at >= 0 AND updated_at < 4102444800
GROUP BY event_day
