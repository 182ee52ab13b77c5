-- uses: to_score = long_issues
WITH terms AS (
    SELECT id, issue_key, class, token, count(*) AS n
    FROM (
        SELECT id, issue_key, class,
            unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS token
        FROM to_score
    )
    GROUP BY ALL
), vocabulary AS (
    SELECT class, token, sum(n) AS total, count(*) AS users,
        sum(sum(n) * sum(n)) OVER (PARTITION BY class) AS class_square
    FROM terms GROUP BY class, token
), measures AS (
    SELECT id, issue_key, class,
        sum(n * total) / sqrt(sum(n * n) * max(class_square)) AS c,
        sum(if(length(token) >= 8 OR regexp_matches(token, '[0-9]'), n, 0)) / sum(n) AS detail,
        count(*) AS n_tokens, count(*) FILTER (users = 1) AS n_own
    FROM terms JOIN vocabulary USING (class, token)
    GROUP BY id, issue_key, class
)
SELECT *, percent_rank() OVER (ORDER BY detail) AS s, n_own / n_tokens AS v FROM measures
