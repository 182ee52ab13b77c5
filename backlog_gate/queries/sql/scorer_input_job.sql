-- uses: baseline
SELECT rank_priority_only, issue_key AS req_id, 'backlog' AS system, class,
    'tracker_backlog' AS source, issue_type, text
FROM baseline
