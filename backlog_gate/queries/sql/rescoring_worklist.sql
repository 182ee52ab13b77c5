-- uses: old_backlog, new_backlog, scores
SELECT * FROM (
    SELECT issue_key,
        CASE
            WHEN NOT EXISTS (FROM scores WHERE complete AND scores.issue_key = later.issue_key)
                THEN 'unscored'
            WHEN later.text != earlier.text THEN 'text_changed'
            WHEN later.class != earlier.class THEN 'class_changed'
        END AS reason,
        later.class, later.text_len
    FROM new_backlog later LEFT JOIN old_backlog earlier USING (issue_key)
)
WHERE text_len >= 30 AND reason IS NOT NULL
