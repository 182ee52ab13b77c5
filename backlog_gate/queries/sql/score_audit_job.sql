-- uses: scores
WITH cells AS (
    SELECT score_row_no, unnest(['issue_key', 'c', 's', 'v']) AS column_name,
        unnest([issue_key, c_text, s_text, v_text]) AS text, unnest([NULL, c, s, v]) AS number
    FROM scores
), steps AS (
    SELECT *, lag(number) OVER (PARTITION BY column_name ORDER BY score_row_no) AS previous
    FROM cells
)
SELECT column_name, count(score_row_no) AS n_rows, n_rows - count(text) AS n_missing,
    if(is_score, count(text) - count(number), NULL) AS n_not_numeric,
    min(number) AS min_value, max(number) AS max_value,
    if(is_score, count(*) FILTER (number > previous), NULL) AS n_rises,
    if(is_score, count(*) FILTER (number < previous), NULL) AS n_falls,
    if(is_score, count(number) = n_rows AND (n_rises = 0 OR n_falls = 0), NULL) AS monotonic
FROM (VALUES ('issue_key', false), ('c', true), ('s', true), ('v', true))
    AS names(column_name, is_score)
LEFT JOIN steps USING (column_name)
GROUP BY column_name, is_score
